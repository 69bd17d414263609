SELECT
    year_month,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id) AS order_count
FROM lines
GROUP BY ALL
ORDER BY year_month
