SELECT
    customer_id,
    max(order_day) AS last_order_day,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(sales), 0)::DECIMAL(22,2) AS total_sales,
    ntile(4) OVER (ORDER BY last_order_day DESC, customer_id)::INT AS recency_quartile,
    ntile(4) OVER (ORDER BY order_count DESC, customer_id)::INT AS frequency_quartile,
    ntile(4) OVER (ORDER BY total_sales DESC, customer_id)::INT AS monetary_quartile,
    concat(recency_quartile, frequency_quartile, monetary_quartile) AS rfm_code
FROM lines
GROUP BY customer_id
