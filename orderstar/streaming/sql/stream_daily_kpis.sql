SELECT
    order_day,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    sum(late_delivery_risk)::BIGINT AS late_count
FROM lines
GROUP BY ALL
