WITH known AS (FROM named WHERE loaded_at < TIMESTAMP '2017-01-01')
SELECT row_id, 'order_date' AS relationship, order_item_id
FROM named WHERE order_day NOT IN (FROM calendar)
UNION
SELECT row_id, 'ship_date', order_item_id
FROM named WHERE ship_day NOT IN (FROM calendar)
UNION
SELECT row_id, 'customer', order_item_id
FROM named ANTI JOIN known USING (customer_id) WHERE customer_id IS NOT NULL
UNION
SELECT row_id, 'product', order_item_id
FROM named ANTI JOIN known USING (product_card_id) WHERE product_card_id IS NOT NULL
UNION
SELECT row_id, 'shipping', order_item_id
FROM named ANTI JOIN known USING (shipping_mode) WHERE shipping_mode IS NOT NULL
UNION
SELECT row_id, 'region', order_item_id
FROM named ANTI JOIN known USING (market, order_region, order_country, order_state, order_city)
WHERE market || order_region || order_country || order_state || order_city IS NOT NULL
