WITH report_rows(report_name, amount) AS (
    SELECT unnest(['monthly_sales', 'running_sales', 'sales_growth']), sum(sales)
    FROM lines GROUP BY year_month
    UNION ALL SELECT 'late_deliveries', count(*) FROM lines GROUP BY kept_delivery_status
    UNION ALL SELECT 'shipping_days_by_mode', NULL FROM lines GROUP BY shipping_mode
    UNION ALL SELECT 'profit_by_region', sum(sales) FROM lines GROUP BY market, order_region
    UNION ALL SELECT 'product_velocity', total_units_sold FROM velocity
    UNION ALL (
        SELECT 'sales_by_category', sum(lines.sales)
        FROM lines JOIN products USING (product_card_id)
        GROUP BY products.kept_category_name, products.kept_department_name
    )
    UNION ALL (
        SELECT 'top_customers', sum(sales) FROM lines GROUP BY customer_id
        ORDER BY 2 DESC NULLS LAST LIMIT 20
    )
    UNION ALL (
        SELECT 'top_products', sum(sales) FROM lines GROUP BY product_card_id
        ORDER BY 2 DESC NULLS LAST LIMIT 20
    )
)
SELECT
    reports.report_name,
    count(report_rows.report_name) AS row_count,
    sum(amount)::DECIMAL(22,2) AS control_total
FROM unnest([
    'monthly_sales', 'late_deliveries', 'shipping_days_by_mode', 'top_customers', 'top_products',
    'profit_by_region', 'sales_by_category', 'running_sales', 'sales_growth', 'product_velocity'
]) AS reports(report_name)
LEFT JOIN report_rows ON report_rows.report_name = reports.report_name
GROUP BY ALL
