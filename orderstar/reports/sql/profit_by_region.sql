SELECT
    market,
    order_region,
    sum(sales)::DECIMAL(22,2) AS total_sales,
    sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
    count(DISTINCT order_id) AS order_count,
    100 * total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS profit_margin_pct
FROM lines
GROUP BY market, order_region
ORDER BY total_profit DESC NULLS LAST, market, order_region
