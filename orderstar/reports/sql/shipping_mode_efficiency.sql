SELECT
    market,
    order_region,
    shipping_mode,
    count(*) AS line_count,
    avg(days_for_shipping_real) AS avg_actual_days,
    100 * sum(late_delivery_risk)::DOUBLE / count(*) AS late_delivery_pct,
    (100 * sum(line_cost))::BIGINT / (100 * count(line_cost)) AS cost_per_line,
    CASE WHEN cost_per_line IS NOT NULL
        THEN rank() OVER (PARTITION BY market, order_region ORDER BY cost_per_line NULLS LAST)
    END::INT AS cost_rank
FROM lines
LEFT JOIN line_costs USING (order_item_id)
GROUP BY market, order_region, shipping_mode
