WITH
-- Staged rows with their two dates; null where the text isn't a valid date.
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
             AND order_date NOT LIKE '%/0000 %'
             THEN try_strptime(order_date, '%m/%d/%Y %H:%M')::DATE END AS order_day,
        CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
             AND shipping_date NOT LIKE '%/0000 %'
             THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M')::DATE END AS ship_day
    FROM staging_orders
),
-- The same with each name in its first spelling. Statuses and categories keep their own as well.
named AS (
    SELECT * REPLACE (
        arg_min(market, row_id)
            OVER (PARTITION BY lower(strip_accents(market))) AS market,
        arg_min(order_region, row_id)
            OVER (PARTITION BY lower(strip_accents(order_region))) AS order_region,
        arg_min(order_country, row_id)
            OVER (PARTITION BY lower(strip_accents(order_country))) AS order_country,
        arg_min(order_state, row_id)
            OVER (PARTITION BY lower(strip_accents(order_state))) AS order_state,
        arg_min(order_city, row_id)
            OVER (PARTITION BY lower(strip_accents(order_city))) AS order_city,
        arg_min(shipping_mode, row_id)
            OVER (PARTITION BY lower(strip_accents(shipping_mode))) AS shipping_mode),
        arg_min(order_status, row_id)
            OVER (PARTITION BY lower(strip_accents(order_status))) AS kept_order_status,
        arg_min(delivery_status, row_id)
            OVER (PARTITION BY lower(strip_accents(delivery_status))) AS kept_delivery_status,
        arg_min(category_name, row_id)
            OVER (PARTITION BY lower(strip_accents(category_name))) AS kept_category_name,
        arg_min(department_name, row_id)
            OVER (PARTITION BY lower(strip_accents(department_name))) AS kept_department_name
    FROM dated
),
calendar AS (
    SELECT day::DATE AS full_date
    FROM generate_series(DATE '2015-01-01', DATE '2018-02-28', INTERVAL 1 DAY) AS days(day)
),
usable AS (
    SELECT *, strftime(order_day, '%Y-%m') AS year_month, year(order_day)::INT AS order_year
    FROM named
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND product_card_id IS NOT NULL AND shipping_mode IS NOT NULL
        AND market IS NOT NULL AND order_region IS NOT NULL AND order_country IS NOT NULL
        AND order_state IS NOT NULL AND order_city IS NOT NULL
        AND order_day IN (FROM calendar) AND ship_day IN (FROM calendar)
),
lines AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY row_id) = 1
),
customers AS (
    FROM named
    WHERE customer_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY order_item_id NULLS FIRST, row_id) = 1
),
products AS (
    FROM named
    WHERE product_card_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY product_card_id ORDER BY order_item_id NULLS FIRST, row_id) = 1
),
regions AS (
    SELECT
        row_number() OVER (ORDER BY
            lower(strip_accents(market)) NULLS FIRST,
            lower(strip_accents(order_region)) NULLS FIRST,
            lower(strip_accents(order_country)) NULLS FIRST,
            lower(strip_accents(order_state)) NULLS FIRST,
            lower(strip_accents(order_city)) NULLS FIRST)::INT AS region_key,
        *
    FROM (SELECT DISTINCT market, order_region, order_country, order_state, order_city FROM named)
),
modes AS (
    SELECT
        row_number() OVER (ORDER BY lower(strip_accents(shipping_mode)))::INT AS shipping_mode_key,
        shipping_mode
    FROM (SELECT DISTINCT shipping_mode FROM named WHERE shipping_mode IS NOT NULL)
),
velocity AS (
    SELECT
        product_card_id,
        sum(order_item_quantity)::BIGINT AS total_units_sold,
        ntile(4) OVER (ORDER BY sum(order_item_quantity) DESC NULLS LAST, product_card_id)::INT
            AS velocity_quartile,
        ['Fast-moving', 'Moderate', 'Moderate', 'Slow-moving'][velocity_quartile]
            AS velocity_segment
    FROM lines
    GROUP BY product_card_id
),
supplied_lines AS (
    SELECT *, lower(strip_accents(delivery_status)) IS DISTINCT FROM 'canceled' AS is_fulfilled
    FROM lines
    JOIN (SELECT DISTINCT order_item_id, supplier_id FROM line_supplier) USING (order_item_id)
    JOIN (SELECT supplier_id, min(supplier_name) AS supplier_name FROM line_supplier GROUP BY ALL)
        USING (supplier_id)
),
line_costs AS (
    SELECT order_item_id, sum(DISTINCT shipping_cost) AS line_cost
    FROM line_freight
    WHERE shipping_cost IS NOT NULL
    GROUP BY ALL
),
shelf_counts AS (
    SELECT product_card_id, location_id, snapshot_date, greatest(min(on_hand), 0) AS on_hand
    FROM stock_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
current_stock AS (
    FROM shelf_counts
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_card_id, location_id)
),
product_stock AS (
    SELECT
        product_card_id,
        sum(on_hand)::BIGINT AS units_on_hand,
        count(*) AS location_count,
        max(snapshot_date) AS last_counted,
        CASE WHEN units_on_hand = 0 THEN 'out of stock'
             WHEN units_on_hand <= 20 THEN 'low' ELSE 'available' END AS stock_status
    FROM current_stock
    GROUP BY product_card_id
)
