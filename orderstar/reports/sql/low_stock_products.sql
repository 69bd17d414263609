SELECT product_card_id, units_on_hand, stock_status, total_units_sold, velocity_segment
FROM product_stock
LEFT JOIN velocity USING (product_card_id)
WHERE units_on_hand <= 20
