SELECT
    customer_id,
    customer_fname || ' ' || customer_lname AS customer_name,
    customer_segment,
    total_sales,
    total_profit,
    rank() OVER (ORDER BY total_sales DESC NULLS LAST)::INT AS sales_rank
FROM (
    SELECT
        customer_id,
        sum(sales)::DECIMAL(22,2) AS total_sales,
        sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit
    FROM lines
    GROUP BY ALL
)
JOIN customers USING (customer_id)
ORDER BY sales_rank, customer_id
LIMIT 20
