SELECT
    kept_order_status AS order_status,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    sum(sales)::DECIMAL(22,2) AS total_sales
FROM lines
GROUP BY ALL
