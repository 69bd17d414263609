SELECT
    order_item_id,
    order_id,
    strftime(order_day, '%Y%m%d')::INT AS order_date_key,
    strftime(ship_day, '%Y%m%d')::INT AS ship_date_key,
    customer_id,
    product_card_id,
    region_key,
    shipping_mode_key,
    order_status,
    payment_type,
    days_for_shipping_real,
    days_for_shipment_scheduled,
    days_for_shipping_real AS delivery_days,
    late_delivery_risk AS is_late_delivery,
    delivery_status,
    sales,
    order_item_total,
    order_profit_per_order,
    order_item_profit_ratio,
    order_item_discount,
    order_item_discount_rate,
    order_item_quantity,
    order_item_product_price,
    sales_per_customer
FROM lines
JOIN regions USING (market, order_region, order_country, order_state, order_city)
JOIN modes USING (shipping_mode)
