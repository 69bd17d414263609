SELECT product_card_id, product_name, total_units_sold, velocity_quartile, velocity_segment
FROM velocity
JOIN products USING (product_card_id)
ORDER BY total_units_sold DESC NULLS LAST, product_card_id
