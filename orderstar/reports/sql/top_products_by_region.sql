SELECT
    market,
    order_region,
    product_card_id,
    product_name,
    total_sales,
    row_number() OVER (region ORDER BY total_sales DESC NULLS LAST, product_card_id)::INT
        AS sales_row_num,
    100 * total_sales::DOUBLE / nullif(sum(total_sales) OVER region, 0)::DOUBLE AS region_share_pct
FROM (
    SELECT market, order_region, product_card_id, sum(sales)::DECIMAL(22,2) AS total_sales
    FROM lines
    GROUP BY ALL
)
JOIN (SELECT product_card_id, product_name FROM products) USING (product_card_id)
WINDOW region AS (PARTITION BY market, order_region)
QUALIFY sales_row_num <= 20
