SELECT
    kept_category_name AS category_name,
    kept_department_name AS department_name,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    sum(order_item_quantity)::BIGINT AS total_units_sold
FROM (SELECT product_card_id, sales, order_profit_per_order, order_item_quantity FROM lines)
JOIN (SELECT product_card_id, kept_category_name, kept_department_name FROM products)
    USING (product_card_id)
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, category_name NULLS FIRST, department_name NULLS FIRST
