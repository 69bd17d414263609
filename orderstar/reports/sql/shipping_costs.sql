SELECT
    shipping_mode,
    count(*) AS billed_lines,
    sum(line_cost)::DECIMAL(22,2) AS total_cost,
    sum(sales)::DECIMAL(22,2) AS billed_sales,
    total_cost::DOUBLE / billed_lines AS cost_per_line,
    100 * total_cost::DOUBLE / nullif(billed_sales, 0)::DOUBLE AS cost_pct_of_sales
FROM lines
JOIN line_costs USING (order_item_id)
GROUP BY shipping_mode
