WITH market_days AS (
    SELECT market, unnest((SELECT list(full_date) FROM calendar)) AS full_date
    FROM (SELECT DISTINCT market FROM lines)
),
days AS (
    SELECT market, full_date, coalesce(sum(sales), 0)::DECIMAL(22,2) AS day_sales
    FROM market_days
    LEFT JOIN (SELECT market, order_day AS full_date, sales FROM lines) USING (market, full_date)
    GROUP BY ALL
)
SELECT
    today.*,
    sum(today.day_sales) OVER (
        PARTITION BY today.market, date_trunc('month', today.full_date) ORDER BY today.full_date
    )::DECIMAL(22,2) AS mtd_sales,
    sum(today.day_sales) OVER (
        PARTITION BY today.market, year(today.full_date) ORDER BY today.full_date
    )::DECIMAL(22,2) AS ytd_sales,
    sum(today.day_sales) OVER (
        PARTITION BY today.market ORDER BY today.full_date RANGE INTERVAL 27 DAYS PRECEDING
    )::DECIMAL(22,2) AS trailing_28_sales,
    earlier.day_sales AS prior_year_day_sales
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.market = today.market AND earlier.full_date = today.full_date - INTERVAL 1 YEAR
