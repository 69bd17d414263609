SELECT
    order_item_id,
    days_for_shipping_real AS delivery_days,
    days_for_shipment_scheduled,
    late_delivery_risk AS is_late_delivery
FROM lines
