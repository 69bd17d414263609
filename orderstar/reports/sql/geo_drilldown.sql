WITH places AS (
    SELECT
        (5 - bit_count(grouping(market, order_region, order_country, order_state, order_city)))::INT
            AS geo_level,
        market, order_region, order_country, order_state, order_city,
        sum(sales)::DECIMAL(22,2) AS total_sales,
        sum(order_profit_per_order)::DECIMAL(22,2) AS total_profit,
        count(DISTINCT order_id) AS order_count
    FROM lines
    GROUP BY ROLLUP (market, order_region, order_country, order_state, order_city)
    HAVING count(*) > 0
),
paths AS (
    SELECT *, [market, order_region, order_country, order_state, order_city][:geo_level] AS path
    FROM places
)
SELECT
    child.* EXCLUDE (path),
    100 * child.total_sales::DOUBLE / nullif(parent.total_sales, 0)::DOUBLE AS parent_share_pct
FROM paths AS child
LEFT JOIN paths AS parent
    ON parent.geo_level = child.geo_level - 1 AND parent.path = array_pop_back(child.path)
