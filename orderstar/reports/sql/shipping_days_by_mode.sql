SELECT
    shipping_mode,
    avg(days_for_shipping_real) AS avg_actual_shipping_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_shipping_days,
    avg(days_for_shipping_real::BIGINT - days_for_shipment_scheduled) AS avg_days_over_schedule
FROM lines
GROUP BY ALL
ORDER BY avg_actual_shipping_days DESC NULLS LAST, shipping_mode
