WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS age FROM bookings
), t AS (
  SELECT trip_id, CAST(timezone('UTC', start_timestamp) AS DATE) AS flight_date FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT price, CASE WHEN b.age > 1 THEN 'superseded' WHEN b.trip_id IS NULL THEN 'null_trip'
                     WHEN t.trip_id IS NULL THEN 'unknown_trip'
                     WHEN flight_date < DATE '2024-08-01' THEN 'before_calendar'
                     WHEN flight_date >= DATE '2026-07-01' THEN 'after_calendar' ELSE 'in_daily' END AS outcome
  FROM b LEFT JOIN t ON b.trip_id = t.trip_id
)
SELECT o.outcome, count(r.outcome) AS n_rows, CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS revenue
FROM (VALUES ('superseded'), ('null_trip'), ('unknown_trip'), ('before_calendar'), ('after_calendar'),
             ('in_daily')) o(outcome)
LEFT JOIN r ON r.outcome = o.outcome
GROUP BY 1
