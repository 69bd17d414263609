WITH earlier_lines AS (
    FROM usable
    WHERE loaded_at < TIMESTAMP '2017-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY row_id) = 1
)
SELECT
    year_month,
    coalesce(earlier.lines, 0) AS lines_before,
    coalesce(later.lines, 0) AS lines_after,
    earlier.sales::DECIMAL(22,2) AS sales_before,
    later.sales::DECIMAL(22,2) AS sales_after
FROM (SELECT year_month, count(*) AS lines, sum(sales) AS sales FROM earlier_lines GROUP BY ALL)
    AS earlier
FULL JOIN (SELECT year_month, count(*) AS lines, sum(sales) AS sales FROM lines GROUP BY ALL)
    AS later USING (year_month)
