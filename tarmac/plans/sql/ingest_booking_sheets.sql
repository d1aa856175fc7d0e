WITH d AS (SELECT DISTINCT * FROM booking_sheet_rows),
t AS (
  SELECT file_name, row_number,
         regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS o, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS c,
         regexp_replace(trip_id, '^\s+|\s+$', '', 'g') AS t, regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
         nullif(regexp_replace(seat_number_assigned, '^\s+|\s+$', '', 'g'), '') AS seat_number_assigned,
         nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') AS status
  FROM d
), y AS (
  SELECT file_name, row_number,
         CASE WHEN regexp_full_match(o, '-?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS trip_id,
         CASE WHEN regexp_full_match(p, '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(p AS DECIMAL(12,2)) END AS price,
         seat_number_assigned, status, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS loaded_at
  FROM t
)
SELECT * FROM y WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND trip_id IS NOT NULL AND price IS NOT NULL
