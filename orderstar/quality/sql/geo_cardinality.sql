SELECT
    count(DISTINCT lower(strip_accents(market))) AS markets,
    count(DISTINCT lower(strip_accents(order_region))) AS regions,
    count(DISTINCT lower(strip_accents(order_country))) AS countries,
    count(DISTINCT lower(strip_accents(order_state))) AS states,
    count(DISTINCT lower(strip_accents(order_city))) AS cities
FROM staging_orders
