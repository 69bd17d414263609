SELECT
    date_role,
    strftime(day, '%Y-%m') AS year_month,
    count(*) AS line_count,
    avg(days_for_shipping_real) AS avg_actual_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days,
    100 * sum(late_delivery_risk)::DOUBLE / count(*) AS late_delivery_pct
FROM (
    SELECT 'order' AS date_role, order_day AS day, * FROM lines
    UNION ALL
    SELECT 'ship', ship_day, * FROM lines
)
GROUP BY ALL
