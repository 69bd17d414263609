SELECT product_card_id, product_name, category_name, totals.* EXCLUDE (product_card_id)
FROM (
    SELECT
        product_card_id,
        sum(sales)::DECIMAL(22,2) AS total_sales,
        sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
        sum(order_item_quantity)::BIGINT AS total_units_sold,
        count(DISTINCT order_id) AS order_count,
        100 * total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS profit_margin_pct
    FROM lines
    GROUP BY product_card_id
) AS totals
JOIN products USING (product_card_id)
