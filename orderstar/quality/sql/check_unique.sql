SELECT order_item_id, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM staging_orders) AS version
WHERE order_item_id IS NOT NULL
GROUP BY order_item_id
HAVING count(*) > 1
