WITH starters AS (
    SELECT
        customer_id,
        min(order_day) AS first_day,
        count(*) OVER (PARTITION BY min(year_month)) AS cohort_size
    FROM lines
    GROUP BY customer_id
)
SELECT
    strftime(first_day, '%Y-%m') AS cohort_month,
    date_diff('month', first_day, order_day)::INT AS month_no,
    count(DISTINCT customer_id) AS customer_count,
    sum(sales)::DECIMAL(22, 2) AS total_sales,
    100 * customer_count / any_value(cohort_size) AS retention_pct
FROM lines
JOIN starters USING (customer_id)
GROUP BY 1, 2
