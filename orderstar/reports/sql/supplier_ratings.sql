SELECT
    supplier_id,
    supplier_name,
    count(*) AS line_count,
    50 * (count(*) FILTER (late_delivery_risk = 0) + count(*) FILTER (is_fulfilled)) / count(*)
        AS rating,
    rank() OVER (ORDER BY rating DESC)::INT AS rating_rank
FROM supplied_lines
GROUP BY supplier_id, supplier_name
ORDER BY rating_rank, supplier_id
LIMIT 20
