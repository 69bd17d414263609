WITH whole_orders AS (
    SELECT
        min(year_month) AS year_month,
        count(*) FILTER (late_delivery_risk = 0) = count(*) AS on_time,
        count(*) FILTER (lower(strip_accents(delivery_status)) = 'canceled') = 0 AS in_full
    FROM lines
    GROUP BY order_id
)
SELECT
    year_month,
    count(*) AS order_count,
    100 * avg(on_time::INT) AS on_time_pct,
    100 * avg(in_full::INT) AS in_full_pct,
    100 * avg((on_time AND in_full)::INT) AS on_time_in_full_pct
FROM whole_orders
GROUP BY year_month
ORDER BY year_month
