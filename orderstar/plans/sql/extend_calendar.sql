WITH faults AS (
    SELECT DISTINCT
        is_after, row_id, order_item_id, order_item_quantity, sales, order_day, ship_day,
        CASE
            WHEN order_item_id IS NULL OR order_id IS NULL OR customer_id IS NULL
                OR product_card_id IS NULL THEN 'missing_id'
            WHEN shipping_mode IS NULL THEN 'missing_mode'
            WHEN market || order_region || order_country || order_state || order_city IS NULL
                THEN 'missing_geography'
            WHEN order_day IS NULL OR ship_day IS NULL THEN 'bad_date'
            WHEN year(least(order_day, ship_day)) < first_year
                OR year(greatest(order_day, ship_day)) > last_year THEN 'outside_calendar'
        END AS fault
    FROM dated,
        (VALUES (false, 2015, 2016), (true, 2014, 2018)) AS t(is_after, first_year, last_year)
),
states AS (
    SELECT *,
        coalesce(fault, CASE
            WHEN row_id = min(row_id) OVER (PARTITION BY is_after, order_item_id, fault)
            THEN 'loaded' ELSE 'repeated_id' END) AS state
    FROM faults
)
SELECT
    row_id,
    later.order_item_id,
    later.order_item_quantity,
    later.sales,
    earlier.state AS state_before,
    later.state AS state_after,
    CASE WHEN later.state = 'loaded' THEN later.order_day END AS order_day,
    CASE WHEN later.state = 'loaded' THEN later.ship_day END AS ship_day
FROM states AS later JOIN states AS earlier USING (row_id)
WHERE later.is_after AND NOT earlier.is_after
