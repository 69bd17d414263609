WITH shelf_days AS (
    FROM (SELECT DISTINCT product_card_id, location_id FROM shelf_counts), calendar
),
daily_stock AS (
    SELECT days.product_card_id, full_date, sum(on_hand)::BIGINT AS units
    FROM shelf_days AS days
    ASOF JOIN shelf_counts AS counts ON days.product_card_id = counts.product_card_id
        AND days.location_id = counts.location_id AND full_date >= snapshot_date
    GROUP BY ALL
),
daily_sales AS (
    SELECT product_card_id, order_day AS full_date, sum(order_item_quantity) AS sold
    FROM lines
    GROUP BY ALL
)
SELECT
    product_card_id,
    strftime(full_date, '%Y-%m') AS year_month,
    count(*)::INT AS known_days,
    avg(units) AS avg_units,
    arg_max(units, full_date) AS closing_units,
    100 * avg((units > 0)::INT) AS availability_pct,
    coalesce(sum(sold), 0)::BIGINT AS units_sold,
    units_sold / nullif(avg_units, 0) AS turnover
FROM daily_stock LEFT JOIN daily_sales USING (product_card_id, full_date)
GROUP BY product_card_id, year_month
