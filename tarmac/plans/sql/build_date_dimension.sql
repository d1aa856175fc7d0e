SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       monthname(d) AS month_name, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name
FROM range(DATE '2024-08-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)
