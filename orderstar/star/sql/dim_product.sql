SELECT
    product_card_id,
    product_name,
    product_price,
    product_status,
    category_id,
    category_name,
    department_id,
    department_name
FROM products
