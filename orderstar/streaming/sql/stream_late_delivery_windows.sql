SELECT
    window_start,
    shipping_mode,
    count(*) AS line_count,
    count(*) FILTER (late_delivery_risk = 1) AS late_lines,
    100 * late_lines / line_count AS late_delivery_pct
FROM (
    SELECT ship_day - unnest(range(7))::INT AS window_start, shipping_mode, late_delivery_risk
    FROM lines
)
GROUP BY window_start, shipping_mode
