WITH s AS (
  SELECT CAST(unnest(generate_series(DATE '2024-08-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
), o AS (
  SELECT s.snapshot_date, b.* FROM s JOIN bookings b ON timezone('UTC', b.loaded_at) < s.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, order_id ORDER BY loaded_at DESC) = 1
), t AS (
  SELECT s.snapshot_date, trip_id, timezone('UTC', start_timestamp) AS starts
  FROM s JOIN trips ON timezone('UTC', loaded_at) < s.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, trip_id ORDER BY loaded_at DESC) = 1
)
SELECT o.snapshot_date, CAST(date_trunc('month', t.starts) AS DATE) AS flight_month,
       count(*) AS open_orders, CAST(coalesce(sum(o.price), 0) AS DECIMAL(22, 2)) AS open_revenue
FROM o JOIN t ON o.snapshot_date = t.snapshot_date AND o.trip_id = t.trip_id
WHERE o.status IN ('Booked', 'Finished') AND t.starts >= o.snapshot_date
GROUP BY 1, 2
