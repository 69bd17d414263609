SELECT DISTINCT
    row_id,
    strftime(order_day, '%Y%m%d')::INT AS order_date_key,
    strftime(ship_day, '%Y%m%d')::INT AS ship_date_key
FROM dated
