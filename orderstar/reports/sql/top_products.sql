SELECT
    product_card_id,
    product_name,
    category_name,
    total_sales,
    total_units_sold,
    row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_card_id)::INT AS sales_row_num
FROM (
    SELECT
        product_card_id,
        sum(sales)::DECIMAL(22,2) AS total_sales,
        sum(order_item_quantity)::BIGINT AS total_units_sold
    FROM lines
    GROUP BY ALL
)
JOIN products USING (product_card_id)
ORDER BY sales_row_num
LIMIT 20
