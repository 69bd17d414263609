SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS full_date
FROM (
    SELECT min(day) AS first_day, max(day) AS last_day
    FROM (SELECT unnest([order_day, ship_day]) AS day FROM dated)
)
