WITH standing AS (
    SELECT *,
        (product_price, category_id, lower(strip_accents(product_name)),
            lower(strip_accents(category_name))) AS tracked
    FROM dated
    WHERE product_card_id IS NOT NULL AND product_name IS NOT NULL AND product_price IS NOT NULL
        AND category_id IS NOT NULL AND category_name IS NOT NULL AND order_day IN (FROM calendar)
    QUALIFY row_number() OVER (
        PARTITION BY product_card_id, order_day
        ORDER BY try_strptime(order_date, '%m/%d/%Y %H:%M') DESC, row_id DESC) = 1
),
changes AS (
    FROM standing
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY product_card_id ORDER BY order_day)
)
SELECT
    product_card_id,
    row_number() OVER by_day::INT AS version_no,
    product_name,
    product_price,
    category_id,
    category_name,
    order_day AS valid_from,
    lead(order_day) OVER by_day AS valid_to,
    lead(order_day) OVER by_day IS NULL AS is_current
FROM changes
WINDOW by_day AS (PARTITION BY product_card_id ORDER BY order_day)
