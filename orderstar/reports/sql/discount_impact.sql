SELECT
    (ceil(order_item_discount_rate * 20) * 5)::INT AS discount_up_to_pct,
    count(*) AS line_count,
    avg(order_item_quantity) AS avg_units,
    sum(sales)::DECIMAL(22, 2) AS total_sales,
    sum(order_item_discount)::DECIMAL(22, 2) AS total_discount,
    sum(order_profit_per_order)::DECIMAL(22, 2) AS total_profit,
    100 * total_profit::DOUBLE / nullif(total_sales, 0) AS profit_margin_pct
FROM lines
GROUP BY 1
ORDER BY 1 NULLS FIRST
