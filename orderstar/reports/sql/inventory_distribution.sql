SELECT
    location_id,
    kept_category_name AS category_name,
    location_name,
    sum(on_hand)::BIGINT AS units_on_hand,
    count(*) AS product_count,
    count(*) FILTER (on_hand = 0) AS out_of_stock_products,
    100 * sum(on_hand)::DOUBLE / nullif(sum(sum(on_hand)) OVER (), 0)::DOUBLE AS unit_share_pct
FROM current_stock
LEFT JOIN products USING (product_card_id)
LEFT JOIN stock_locations USING (location_id)
GROUP BY location_id, kept_category_name, location_name
