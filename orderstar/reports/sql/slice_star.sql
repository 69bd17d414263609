SELECT
    year_month,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id) AS order_count
FROM lines
WHERE order_day BETWEEN DATE '2015-07-01' AND DATE '2017-12-31'
    AND lower(strip_accents(market)) IN ('norvalia', 'austremar', 'telumbra')
    AND lower(strip_accents(shipping_mode)) IN ('ground', 'air')
    AND customer_id IN (
        SELECT customer_id FROM customers
        WHERE lower(strip_accents(customer_segment)) IN ('household', 'business'))
    AND product_card_id IN (
        SELECT product_card_id FROM products
        WHERE lower(strip_accents(category_name)) IN ('hand tools', 'cafe ware', 'storage'))
GROUP BY ALL
ORDER BY year_month
