SELECT region_key, market, order_region, order_country, order_state, order_city
FROM regions
