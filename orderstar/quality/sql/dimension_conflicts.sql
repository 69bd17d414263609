WITH stated AS (
    SELECT DISTINCT
        'customer' AS dimension, customer_id AS member_id, order_item_id, row_id,
        unnest([
            {attribute: 'customer_fname', value: customer_fname::VARCHAR},
            {attribute: 'customer_lname', value: customer_lname::VARCHAR},
            {attribute: 'customer_segment', value: customer_segment::VARCHAR},
            {attribute: 'customer_city', value: customer_city::VARCHAR},
            {attribute: 'customer_state', value: customer_state::VARCHAR},
            {attribute: 'customer_country', value: customer_country::VARCHAR},
            {attribute: 'customer_zipcode', value: customer_zipcode::VARCHAR}
        ], recursive := true)
    FROM staging_orders
    UNION ALL
    SELECT DISTINCT
        'product' AS dimension, product_card_id AS member_id, order_item_id, row_id,
        unnest([
            {attribute: 'product_name', value: product_name::VARCHAR},
            {attribute: 'product_price', value: product_price::VARCHAR},
            {attribute: 'product_status', value: product_status::VARCHAR},
            {attribute: 'category_id', value: category_id::VARCHAR},
            {attribute: 'category_name', value: category_name::VARCHAR},
            {attribute: 'department_id', value: department_id::VARCHAR},
            {attribute: 'department_name', value: department_name::VARCHAR}
        ], recursive := true)
    FROM staging_orders
)
SELECT
    dimension,
    member_id,
    attribute,
    count(DISTINCT [value]) AS value_count,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS differing_rows
FROM (
    SELECT *, first_value(value) OVER (
        PARTITION BY dimension, member_id, attribute ORDER BY order_item_id NULLS FIRST, row_id
    ) AS kept_value
    FROM stated
    WHERE member_id IS NOT NULL
)
GROUP BY ALL
HAVING value_count > 1
