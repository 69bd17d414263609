SELECT
    arg_min(customers.customer_segment, customer_id) AS customer_segment,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS line_count,
    sum(lines.sales)::DECIMAL(22, 2) AS total_sales,
    sum(lines.order_profit_per_order)::DECIMAL(22, 2) AS total_profit,
    100 * total_profit::DOUBLE / nullif(total_sales, 0) AS profit_margin_pct
FROM lines
JOIN customers USING (customer_id)
GROUP BY lower(strip_accents(customers.customer_segment))
ORDER BY total_sales DESC NULLS LAST, 1 NULLS FIRST
