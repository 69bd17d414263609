WITH demand AS (
    SELECT product_card_id, market, sum(order_item_quantity)::BIGINT AS recent_units
    FROM lines
    WHERE order_day BETWEEN DATE '2017-11-03' AND DATE '2018-01-31'
    GROUP BY ALL
    HAVING recent_units > 0
)
SELECT
    demand.*,
    coalesce(sum(stock.on_hand), 0)::BIGINT AS units_on_hand,
    90 * units_on_hand / recent_units AS days_of_cover
FROM demand
LEFT JOIN (FROM current_stock JOIN stock_locations USING (location_id)) AS stock
    ON stock.product_card_id = demand.product_card_id
    AND lower(strip_accents(stock.market)) = lower(strip_accents(demand.market))
GROUP BY demand.product_card_id, demand.market, recent_units
