SELECT DISTINCT
    row_id,
    order_item_id,
    CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR customer_id IS NULL
            OR product_card_id IS NULL THEN 'missing_id'
        WHEN shipping_mode IS NULL THEN 'missing_mode'
        WHEN market || order_region || order_country || order_state || order_city IS NULL
            THEN 'missing_geography'
        WHEN order_day IS NULL OR ship_day IS NULL THEN 'bad_date'
        WHEN order_day NOT IN (FROM calendar) OR ship_day NOT IN (FROM calendar)
            THEN 'outside_calendar'
        ELSE 'repeated_id'
    END AS reason
FROM dated
ANTI JOIN lines USING (row_id)
