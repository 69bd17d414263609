WITH RECURSIVE monthly AS (
    SELECT
        product_card_id,
        year(order_day) * 12 + month(order_day) AS month,
        coalesce(sum(order_item_quantity), 0)::DOUBLE AS units
    FROM lines
    GROUP BY ALL
),
smoothed(product_card_id, month, last_month, month_count, level, trend) AS (
    SELECT product_card_id, min(month), max(max(month)) OVER (), 1, arg_min(units, month), 0::DOUBLE
    FROM monthly
    GROUP BY product_card_id
    UNION ALL
    SELECT
        old.product_card_id,
        old.month + 1,
        old.last_month,
        old.month_count + 1,
        0.5 * coalesce(units, 0) + 0.5 * (old.level + old.trend) AS new_level,
        0.25 * (new_level - old.level) + 0.75 * old.trend
    FROM smoothed AS old
    LEFT JOIN monthly
        ON monthly.product_card_id = old.product_card_id AND monthly.month = old.month + 1
    WHERE old.month < old.last_month
)
SELECT
    product_card_id,
    month_count,
    level AS final_level,
    trend AS final_trend,
    greatest(level + trend, 0) AS next_month_units
FROM smoothed
WHERE month = last_month
