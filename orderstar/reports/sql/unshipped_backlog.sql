WITH mode_days AS (
    SELECT shipping_mode, unnest((SELECT list(full_date) FROM calendar)) AS full_date
    FROM (SELECT DISTINCT shipping_mode FROM lines)
),
open_days AS (
    SELECT
        shipping_mode, order_day, order_item_quantity, days_for_shipment_scheduled,
        order_day + unnest(range(ship_day - order_day))::INT AS full_date
    FROM lines
)
SELECT
    shipping_mode,
    full_date,
    count(order_day) AS open_lines,
    coalesce(sum(order_item_quantity), 0)::BIGINT AS open_units,
    count(*) FILTER (full_date - order_day >= days_for_shipment_scheduled) AS overdue_lines
FROM mode_days
LEFT JOIN open_days USING (shipping_mode, full_date)
GROUP BY ALL
