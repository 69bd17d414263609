SELECT
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id) AS order_count,
    avg(days_for_shipping_real) AS avg_delivery_days,
    100 * sum(late_delivery_risk)::DOUBLE / count(*) AS late_delivery_pct
FROM lines
