SELECT
    strftime(order_day, '%Y-%m') AS year_month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_appended,
    count(*) AS rows_after,
    sum(sales)::DECIMAL(22,2) AS total_sales
FROM (
    SELECT order_day, sales, false AS is_new FROM dated
    UNION ALL
    SELECT order_day, sales, true FROM dated_file_lines
)
GROUP BY ALL
