SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    year(full_date)::SMALLINT AS year_num,
    quarter(full_date)::TINYINT AS quarter_num,
    'Q' || quarter_num AS quarter_name,
    month(full_date)::TINYINT AS month_num,
    strftime(full_date, '%B') AS month_name_val,
    strftime(full_date, '%Y-%m') AS year_month,
    day(full_date)::TINYINT AS day_num,
    (isodow(full_date) - 1)::TINYINT AS weekday_num,
    strftime(full_date, '%A') AS weekday_name,
    (isodow(full_date) > 5)::TINYINT AS is_weekend,
    (SELECT count(*) FROM dated WHERE order_day = full_date) AS ordered_rows,
    (SELECT count(*) FROM dated WHERE ship_day = full_date) AS shipped_rows
FROM calendar
