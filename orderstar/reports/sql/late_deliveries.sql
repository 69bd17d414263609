SELECT
    kept_delivery_status AS delivery_status,
    count(*) AS order_line_count,
    sum(late_delivery_risk)::BIGINT AS late_count,
    100 * sum(late_delivery_risk)::DOUBLE / count(*) AS late_delivery_pct
FROM lines
GROUP BY ALL
ORDER BY order_line_count DESC, kept_delivery_status NULLS FIRST
