WITH years AS (SELECT DISTINCT year(loaded_at)::INT AS load_year FROM staging_orders),
so_far AS (FROM years JOIN named ON year(loaded_at) <= load_year),
loaded AS (
    FROM years JOIN usable ON year(loaded_at) <= load_year
    QUALIFY row_number() OVER (PARTITION BY load_year, order_item_id ORDER BY row_id) = 1
),
stored AS (
    SELECT load_year, 'staging' AS table_name, sales FROM so_far
    UNION ALL SELECT load_year, 'fact_orders', sales FROM loaded
    UNION ALL SELECT load_year, 'quarantine', any_value(sales)
        FROM so_far ANTI JOIN loaded USING (load_year, row_id) GROUP BY load_year, row_id
    UNION ALL SELECT load_year, 'dim_date', NULL FROM years, calendar
    UNION ALL SELECT load_year, 'dim_customer', NULL
        FROM so_far WHERE customer_id IS NOT NULL GROUP BY load_year, customer_id
    UNION ALL SELECT load_year, 'dim_product', NULL
        FROM so_far WHERE product_card_id IS NOT NULL GROUP BY load_year, product_card_id
    UNION ALL SELECT load_year, 'dim_region', NULL
        FROM so_far GROUP BY load_year, market, order_region, order_country, order_state, order_city
    UNION ALL SELECT load_year, 'dim_shipping', NULL
        FROM so_far WHERE shipping_mode IS NOT NULL GROUP BY load_year, shipping_mode
),
totals AS (
    SELECT load_year, table_name, count(stored.table_name) AS row_count, sum(sales) AS total_sales
    FROM years
    CROSS JOIN unnest(['staging', 'fact_orders', 'quarantine', 'dim_date', 'dim_customer',
        'dim_product', 'dim_region', 'dim_shipping']) AS tables(table_name)
    LEFT JOIN stored USING (load_year, table_name)
    GROUP BY ALL
)
SELECT
    load_year,
    table_name,
    row_count,
    row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY load_year)
        AS rows_added,
    total_sales::DECIMAL(22, 2) AS total_sales
FROM totals
