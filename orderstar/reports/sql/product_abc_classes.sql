WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_position,
        sum(total_sales) OVER best_first - total_sales AS earlier_sales,
        sum(total_sales) OVER () AS all_sales
    FROM (SELECT product_card_id, sum(sales)::DECIMAL(22,2) AS total_sales FROM lines GROUP BY ALL)
    WHERE total_sales > 0
    WINDOW best_first AS (ORDER BY total_sales DESC, product_card_id)
)
SELECT
    product_card_id,
    total_sales,
    sales_position,
    100 * (earlier_sales + total_sales)::DOUBLE / all_sales::DOUBLE AS cumulative_share_pct,
    CASE WHEN earlier_sales * 100 < all_sales * 80 THEN 'A'
         WHEN earlier_sales * 100 < all_sales * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
