SELECT
    l.order_item_id,
    l.product_card_id,
    l.order_day,
    sum(counted.on_hand)::BIGINT AS units_on_hand,
    l.order_item_quantity > units_on_hand AS is_short
FROM lines AS l
LEFT JOIN current_stock AS shelf ON shelf.product_card_id = l.product_card_id
ASOF LEFT JOIN shelf_counts AS counted
    ON counted.product_card_id = shelf.product_card_id AND counted.location_id = shelf.location_id
    AND counted.snapshot_date <= l.order_day
GROUP BY l.order_item_id, l.product_card_id, l.order_day, l.order_item_quantity
