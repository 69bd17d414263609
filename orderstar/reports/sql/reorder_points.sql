WITH sold AS (
    SELECT
        product_card_id,
        min(order_day) AS first_day,
        max(max(order_day)) OVER () AS last_day,
        coalesce(avg(days_for_shipping_real) FILTER (days_for_shipping_real >= 0), 0) AS lead_days
    FROM lines
    GROUP BY product_card_id
),
demand AS (
    SELECT
        product_card_id,
        lead_days,
        order_day,
        coalesce(sum(order_item_quantity) FILTER (order_item_quantity > 0), 0) AS units
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS order_day FROM sold)
    LEFT JOIN lines USING (product_card_id, order_day)
    GROUP BY ALL
)
SELECT
    product_card_id,
    avg(units) AS mean_daily_units,
    stddev_pop(units) AS stddev_daily_units,
    lead_days,
    1.65 * stddev_daily_units * sqrt(lead_days) AS safety_stock,
    mean_daily_units * lead_days + safety_stock AS reorder_point,
    units_on_hand
FROM demand
LEFT JOIN product_stock USING (product_card_id)
GROUP BY product_card_id, lead_days, units_on_hand
