SELECT
    loaded_at,
    count(*) AS row_count,
    count(*) FILTER (
        order_item_id IS NULL OR order_id IS NULL OR customer_id IS NULL
        OR product_card_id IS NULL OR shipping_mode IS NULL
    ) AS null_key_rows,
    count(*) FILTER (has_good_dates IS NOT TRUE) AS bad_date_rows,
    count(DISTINCT order_item_id) FILTER (occurrences > 1) AS repeated_ids,
    null_key_rows + bad_date_rows + repeated_ids = 0 AS published,
    if(published, count(market || order_region || order_country || order_state || order_city), 0)
        AS published_rows
FROM (
    SELECT
        *,
        order_day IN (FROM calendar) AND ship_day IN (FROM calendar) AS has_good_dates,
        count(*) OVER (PARTITION BY loaded_at, order_item_id) AS occurrences
    FROM dated
)
GROUP BY loaded_at
