WITH d AS (
  SELECT CAST(unnest(generate_series(DATE '2024-08-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS aggregation_date
), o AS (
  SELECT DISTINCT flight_date, customer_id FROM {{build_orders_refined}}
  WHERE flight_date >= DATE '2024-08-01' AND customer_id IS NOT NULL
)
SELECT aggregation_date,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 5) AS customers_last_5d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 7) AS customers_last_7d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 15) AS customers_last_15d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 30) AS customers_last_30d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 60) AS customers_last_60d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 90) AS customers_last_90d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 180) AS customers_last_180d,
       count(DISTINCT customer_id) FILTER (WHERE flight_date > aggregation_date - 365) AS customers_last_365d
FROM d LEFT JOIN o ON flight_date <= aggregation_date AND flight_date > aggregation_date - 365
GROUP BY 1
ORDER BY 1
