SELECT
    year_month,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    100 * total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS profit_margin_pct
FROM lines
GROUP BY year_month
ORDER BY year_month
