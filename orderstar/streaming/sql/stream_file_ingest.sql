SELECT
    raw.file_name,
    count(*) - count(data_lines.line_id) AS skipped_lines,
    count(data_lines.line_id) - count(accepted.line_id) AS rejected_lines,
    count(accepted.line_id) AS accepted_lines,
    sum(accepted.sales)::DECIMAL(22,2) AS accepted_sales
FROM order_file_lines AS raw
LEFT JOIN data_lines ON data_lines.line_id = raw.line_id
LEFT JOIN accepted_lines AS accepted ON accepted.line_id = raw.line_id
GROUP BY ALL
