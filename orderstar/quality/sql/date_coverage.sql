SELECT
    'order_date' AS column_name,
    min(order_day) AS first_date,
    max(order_day) AS last_date,
    count(order_day) AS valid_count,
    count(*) FILTER (order_date IS NULL) AS null_count,
    count(order_date) FILTER (order_day IS NULL) AS invalid_count,
    count(*) FILTER (order_day NOT IN (FROM calendar)) AS outside_calendar_count
FROM dated
UNION ALL
SELECT
    'shipping_date' AS column_name,
    min(ship_day) AS first_date,
    max(ship_day) AS last_date,
    count(ship_day) AS valid_count,
    count(*) FILTER (shipping_date IS NULL) AS null_count,
    count(shipping_date) FILTER (ship_day IS NULL) AS invalid_count,
    count(*) FILTER (ship_day NOT IN (FROM calendar)) AS outside_calendar_count
FROM dated
