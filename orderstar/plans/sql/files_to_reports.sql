WITH file_lines AS (
    FROM dated_file_lines
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND product_card_id IS NOT NULL AND shipping_mode IS NOT NULL
        AND market || order_region || order_country || order_state || order_city IS NOT NULL
        AND order_day IN (FROM calendar) AND ship_day IN (FROM calendar)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_item_id)
)
SELECT
    strftime(order_day, '%Y-%m') AS year_month,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id) AS order_count
FROM file_lines
GROUP BY ALL
ORDER BY year_month
