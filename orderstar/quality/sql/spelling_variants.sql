SELECT
    column_name,
    spelling,
    arg_min(spelling, min(row_id)) OVER same_name AS kept_spelling,
    count(*) AS row_count
FROM staging_orders
UNPIVOT (spelling FOR column_name IN (
    market, order_region, order_country, order_state, order_city, shipping_mode
))
GROUP BY column_name, spelling
WINDOW same_name AS (PARTITION BY column_name, lower(strip_accents(spelling)))
QUALIFY count(*) OVER same_name > 1
