SELECT
    l.order_item_id, l.order_id, l.order_day, l.ship_day, c.customer_segment, p.product_name,
    l.market, l.order_city, l.shipping_mode, l.sales
FROM lines AS l
JOIN customers AS c ON c.customer_id = l.customer_id
JOIN products AS p ON p.product_card_id = l.product_card_id
