WITH d AS (
  SELECT aggregation_date, total_flights AS f,
         orders_active + orders_completed + orders_cancelled AS o, orders_cancelled AS c
  FROM {{build_daily_aggregations}} x
)
SELECT aggregation_date,
  CAST(sum(f) OVER (ORDER BY aggregation_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS flights_last_7d,
  CAST(sum(f) OVER (ORDER BY aggregation_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS flights_last_30d,
  CAST(sum(f) OVER (ORDER BY aggregation_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS flights_last_90d,
  CAST(sum(o) OVER (ORDER BY aggregation_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS orders_last_7d,
  CAST(sum(o) OVER (ORDER BY aggregation_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS orders_last_30d,
  CAST(sum(o) OVER (ORDER BY aggregation_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS orders_last_90d,
  CAST(sum(c) OVER (ORDER BY aggregation_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS cancelled_last_7d,
  CAST(sum(c) OVER (ORDER BY aggregation_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS cancelled_last_30d,
  CAST(sum(c) OVER (ORDER BY aggregation_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS cancelled_last_90d
FROM d ORDER BY aggregation_date
