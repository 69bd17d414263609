SELECT
    l.order_item_id, l.row_id, strftime(l.order_day, '%Y%m%d')::INT AS order_date_key, l.sales,
    c.customer_segment, p.product_name, l.order_city, l.shipping_mode
FROM lines AS l
JOIN customers AS c ON c.customer_id = l.customer_id
JOIN products AS p ON p.product_card_id = l.product_card_id
