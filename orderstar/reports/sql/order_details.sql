SELECT
    l.order_item_id, l.order_id, l.order_day, l.ship_day,
    l.customer_id, c.customer_fname || ' ' || c.customer_lname AS customer_name, c.customer_segment,
    l.product_card_id, p.product_name, p.category_name, p.department_name,
    l.market, l.order_region, l.order_country, l.order_state, l.order_city, l.shipping_mode,
    l.order_status, l.delivery_status, l.days_for_shipping_real AS delivery_days,
    l.order_item_quantity, l.sales, l.order_profit_per_order
FROM lines AS l
JOIN customers AS c ON c.customer_id = l.customer_id
JOIN products AS p ON p.product_card_id = l.product_card_id
