WITH limits(table_name, column_name, max_length) AS (
    VALUES
        ('dim_date', 'quarter_name', 2), ('dim_date', 'year_month', 7),
        ('dim_date', 'month_name_val', 10), ('dim_date', 'weekday_name', 10),
        ('dim_customer', 'customer_zipcode', 20), ('dim_customer', 'customer_segment', 30),
        ('dim_customer', 'customer_state', 50), ('dim_customer', 'customer_fname', 100),
        ('dim_customer', 'customer_lname', 100), ('dim_customer', 'customer_city', 100),
        ('dim_customer', 'customer_country', 100), ('dim_product', 'category_name', 100),
        ('dim_product', 'department_name', 100), ('dim_product', 'product_name', 200),
        ('dim_region', 'market', 50), ('dim_region', 'order_region', 50),
        ('dim_region', 'order_state', 50), ('dim_region', 'order_country', 100),
        ('dim_region', 'order_city', 100), ('dim_shipping', 'shipping_mode', 30),
        ('fact_orders', 'payment_type', 20), ('fact_orders', 'order_status', 30),
        ('fact_orders', 'delivery_status', 30)
),
star AS (
    SELECT
        'Q' || quarter(full_date) AS quarter_name,
        strftime(full_date, '%Y-%m') AS year_month,
        strftime(full_date, '%B') AS month_name_val,
        strftime(full_date, '%A') AS weekday_name
    FROM calendar
    UNION ALL BY NAME SELECT customer_zipcode, customer_segment, customer_state, customer_fname,
        customer_lname, customer_city, customer_country FROM customers
    UNION ALL BY NAME SELECT category_name, department_name, product_name FROM products
    UNION ALL BY NAME SELECT * EXCLUDE (region_key) FROM regions
    UNION ALL BY NAME SELECT shipping_mode FROM modes
    UNION ALL BY NAME SELECT payment_type, order_status, delivery_status FROM lines
),
texts AS (UNPIVOT star ON COLUMNS(*) INTO NAME column_name VALUE text)
SELECT
    table_name,
    column_name,
    max_length,
    count(text) AS value_count,
    max(length(text))::INT AS longest_length,
    count(*) FILTER (length(text) = max_length) AS at_limit_rows,
    count(*) FILTER (length(text) > max_length) AS too_long_rows
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY ALL
