SELECT
    supplier_id,
    order_year,
    count(*) AS line_count,
    list_sort(list(days_for_shipping_real))[(50 * count(*) + 99) // 100] AS p50_days,
    list_sort(list(days_for_shipping_real))[(90 * count(*) + 99) // 100] AS p90_days,
    list_sort(list(days_for_shipping_real))[(99 * count(*) + 99) // 100] AS p99_days,
    stddev_samp(days_for_shipping_real) AS stddev_days
FROM supplied_lines
WHERE days_for_shipping_real IS NOT NULL
GROUP BY supplier_id, order_year
