SELECT
    year_month,
    sum(sales)::DECIMAL(22,2) AS month_sales,
    sum(sum(sales)) OVER (ORDER BY year_month)::DECIMAL(22,2) AS running_total_sales
FROM lines
GROUP BY year_month
ORDER BY year_month
