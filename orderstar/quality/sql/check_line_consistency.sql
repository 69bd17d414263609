SELECT order_item_id, 'sales' AS rule_name FROM lines
WHERE abs(sales - order_item_product_price::DECIMAL(24,2) * order_item_quantity) > 0.01
UNION ALL
SELECT order_item_id, 'total' FROM lines
WHERE abs(order_item_total - (sales - order_item_discount)) > 0.01
UNION ALL
SELECT order_item_id, 'shipping_days' FROM lines
WHERE days_for_shipping_real <> ship_day - order_day
UNION ALL
SELECT order_item_id, 'late_flag' FROM lines
WHERE late_delivery_risk <> (days_for_shipping_real > days_for_shipment_scheduled)::INT
    AND lower(strip_accents(delivery_status)) IS DISTINCT FROM 'canceled'
UNION ALL
SELECT order_item_id, 'customer_copy' FROM lines WHERE order_customer_id <> customer_id
UNION ALL
SELECT order_item_id, 'product_copy' FROM lines WHERE order_item_cardprod_id <> product_card_id
