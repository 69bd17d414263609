SELECT
    'line_supplier' AS feed,
    count(*) AS feed_rows,
    count(*) - count(order_item_id) AS null_key_rows,
    count(order_item_id) FILTER (NOT is_linked) AS orphan_rows,
    count(DISTINCT order_item_id) FILTER (is_linked) AS matched_keys,
    (SELECT count(DISTINCT order_item_id) FROM lines) - matched_keys AS missing_keys
FROM (
    SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM lines) AS is_linked
    FROM line_supplier
)
UNION ALL
SELECT
    'line_freight' AS feed,
    count(*) AS feed_rows,
    count(*) - count(order_item_id) AS null_key_rows,
    count(order_item_id) FILTER (NOT is_linked) AS orphan_rows,
    count(DISTINCT order_item_id) FILTER (is_linked) AS matched_keys,
    (SELECT count(DISTINCT order_item_id) FROM lines) - matched_keys AS missing_keys
FROM (
    SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM lines) AS is_linked
    FROM line_freight
)
UNION ALL
SELECT
    'stock_snapshots' AS feed,
    count(*) AS feed_rows,
    count(*) - count(product_card_id) AS null_key_rows,
    count(product_card_id) FILTER (NOT is_linked) AS orphan_rows,
    count(DISTINCT product_card_id) FILTER (is_linked) AS matched_keys,
    (SELECT count(DISTINCT product_card_id) FROM lines) - matched_keys AS missing_keys
FROM (
    SELECT product_card_id, product_card_id IN (SELECT product_card_id FROM lines) AS is_linked
    FROM stock_snapshots
)
