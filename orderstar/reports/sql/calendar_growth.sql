WITH sold AS (
    SELECT product_card_id, year_month, sum(sales) AS sales
    FROM lines
    GROUP BY GROUPING SETS ((product_card_id, year_month), (year_month))
),
series AS (SELECT product_card_id, min(year_month) AS first_month FROM sold GROUP BY ALL),
months AS (
    SELECT DISTINCT strftime(full_date, '%Y-%m') AS year_month
    FROM calendar
    WHERE full_date <= (SELECT max(order_day) FROM lines)
),
filled AS (
    SELECT
        series.product_card_id,
        months.year_month,
        coalesce(sales, 0)::DECIMAL(22, 2) AS month_sales
    FROM series
    JOIN months ON months.year_month >= first_month
    LEFT JOIN sold ON sold.product_card_id IS NOT DISTINCT FROM series.product_card_id
        AND sold.year_month = months.year_month
),
compared AS (
    SELECT *,
        lag(month_sales, 1) OVER by_month AS prior_month_sales,
        lag(month_sales, 12) OVER by_month AS same_month_prior_year_sales
    FROM filled
    WINDOW by_month AS (PARTITION BY product_card_id ORDER BY year_month)
)
SELECT *,
    100 * (month_sales - prior_month_sales)::DOUBLE / nullif(prior_month_sales, 0)
        AS mom_growth_pct,
    100 * (month_sales - same_month_prior_year_sales)::DOUBLE
        / nullif(same_month_prior_year_sales, 0) AS yoy_growth_pct
FROM compared
