WITH empty_counts AS (
    SELECT *, (
        SELECT min(later.snapshot_date)
        FROM shelf_counts AS later
        WHERE later.product_card_id = zero.product_card_id AND later.location_id = zero.location_id
            AND later.snapshot_date > zero.snapshot_date AND later.on_hand > 0
    ) AS restocked_date
    FROM shelf_counts AS zero
    WHERE on_hand = 0
)
SELECT
    product_card_id,
    location_id,
    min(snapshot_date) AS start_date,
    count(*) AS zero_counts,
    restocked_date,
    (restocked_date - start_date)::INT AS days_out
FROM empty_counts
GROUP BY product_card_id, location_id, restocked_date
