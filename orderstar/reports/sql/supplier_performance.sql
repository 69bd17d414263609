SELECT
    supplier_id,
    supplier_name,
    count(*) AS line_count,
    100 * count(*) FILTER (late_delivery_risk = 0) / count(*) AS on_time_pct,
    100 * count(*) FILTER (is_fulfilled) / count(*) AS fulfilment_pct,
    avg(days_for_shipping_real) AS avg_lead_days,
    max(days_for_shipping_real) AS max_lead_days
FROM supplied_lines
GROUP BY ALL
