WITH stored AS (
    SELECT order_item_id, max(row_id) AS stored_row_id
    FROM usable
    WHERE loaded_at < TIMESTAMP '2017-01-01'
    GROUP BY ALL
)
SELECT
    order_item_id, row_id, order_status, order_item_quantity, sales,
    CASE WHEN stored_row_id IS NULL THEN 'inserted'
         WHEN stored_row_id <> row_id THEN 'updated' ELSE 'kept' END AS merge_action
FROM usable
LEFT JOIN stored USING (order_item_id)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY row_id DESC) = 1
