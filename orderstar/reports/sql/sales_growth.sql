SELECT
    year_month,
    sum(sales)::DECIMAL(22,2) AS month_sales,
    lag(month_sales) OVER months AS prior_month_sales,
    lag(month_sales, 12) OVER months AS same_month_prior_year_sales,
    100 * (month_sales - prior_month_sales)::DOUBLE
        / nullif(prior_month_sales, 0)::DOUBLE AS mom_growth_pct,
    100 * (month_sales - same_month_prior_year_sales)::DOUBLE
        / nullif(same_month_prior_year_sales, 0)::DOUBLE AS yoy_growth_pct
FROM lines
GROUP BY year_month
WINDOW months AS (ORDER BY year_month)
ORDER BY year_month
