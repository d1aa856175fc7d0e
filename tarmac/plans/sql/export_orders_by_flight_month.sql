SELECT CAST(date_trunc('month', flight_date) AS DATE) AS flight_month, count(*) AS n_rows,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
FROM {{build_orders_refined}} r GROUP BY 1
