SELECT
    order_year,
    market,
    shipping_mode,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit
FROM lines
GROUP BY CUBE (order_year, market, shipping_mode)
HAVING count(*) > 0
