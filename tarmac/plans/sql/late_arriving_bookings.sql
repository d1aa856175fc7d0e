WITH cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT DISTINCT order_id, loaded_at, status, trip_id FROM bookings
), p AS (
  SELECT *, coalesce(row_number() OVER w > 1 AND (status IS DISTINCT FROM lag(status) OVER w), false) AS is_status_change
  FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, status, trip_id)
)
SELECT p.order_id, p.loaded_at, p.status, p.trip_id,
       CAST(trunc((epoch_us(p.loaded_at) - epoch_us(t.start_timestamp)) / 3600000000.0) AS BIGINT) AS hours_late,
       p.is_status_change
FROM p JOIN cur_trips t ON p.trip_id = t.trip_id
WHERE p.loaded_at > t.start_timestamp
