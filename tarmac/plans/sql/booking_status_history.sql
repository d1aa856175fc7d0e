WITH d AS (
  SELECT DISTINCT order_id, loaded_at, status FROM bookings WHERE order_id IS NOT NULL
), c AS (
  SELECT *, row_number() OVER w = 1 OR (status IS DISTINCT FROM lag(status) OVER w) AS changed
  FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, status)
), k AS (SELECT * FROM c WHERE changed)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS change_number,
       lag(status) OVER w AS previous_status, status, loaded_at AS changed_at,
       lead(loaded_at) OVER w AS valid_to
FROM k WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, status)
