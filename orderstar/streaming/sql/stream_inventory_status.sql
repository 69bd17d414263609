SELECT current_stock.*, units_on_hand AS product_units, stock_status
FROM current_stock
JOIN product_stock USING (product_card_id)
