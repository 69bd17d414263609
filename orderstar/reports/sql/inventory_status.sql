SELECT product_card_id, product_name, units_on_hand, location_count, last_counted, stock_status
FROM product_stock
LEFT JOIN products USING (product_card_id)
