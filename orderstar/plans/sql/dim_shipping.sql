SELECT shipping_mode_key, shipping_mode
FROM modes
