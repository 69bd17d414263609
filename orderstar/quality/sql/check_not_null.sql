SELECT column_name, null_count, row_count
FROM (
    SELECT
        count(*) AS row_count,
        count(*) - count(order_item_id) AS order_item_id,
        count(*) - count(order_id) AS order_id,
        count(*) - count(customer_id) AS customer_id,
        count(*) - count(product_card_id) AS product_card_id,
        count(*) - count(order_date) AS order_date,
        count(*) - count(shipping_date) AS shipping_date,
        count(*) - count(shipping_mode) AS shipping_mode,
        count(*) - count(market) AS market,
        count(*) - count(order_region) AS order_region,
        count(*) - count(order_country) AS order_country,
        count(*) - count(order_state) AS order_state,
        count(*) - count(order_city) AS order_city
    FROM staging_orders
)
UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
