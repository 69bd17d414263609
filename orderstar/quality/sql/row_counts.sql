SELECT 'staging' AS table_name, count(*) AS row_count FROM staging_orders
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'dim_customer', count(*) FROM customers
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_region', count(*) FROM regions
UNION ALL SELECT 'dim_shipping', count(*) FROM modes
UNION ALL SELECT 'fact_orders', count(*) FROM lines
