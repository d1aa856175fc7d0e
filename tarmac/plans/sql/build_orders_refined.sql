WITH cur_orders AS (
  SELECT * FROM bookings WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
)
SELECT o.order_id, o.customer_id, o.trip_id,
       CAST(timezone('UTC', t.start_timestamp) AS DATE) AS flight_date,
       o.price, o.seat_number_assigned, o.status,
       coalesce(o.status = 'Booked', false) AS is_active,
       coalesce(o.status = 'Finished', false) AS is_completed,
       coalesce(o.status = 'Cancelled', false) AS is_cancelled,
       CASE WHEN o.seat_number_assigned IS NULL THEN NULL
            WHEN length(o.seat_number_assigned) = 0 THEN ''
            ELSE substring(o.seat_number_assigned, 1, length(o.seat_number_assigned) - 1) END AS seat_row,
       CASE WHEN o.seat_number_assigned IS NULL THEN NULL
            ELSE right(o.seat_number_assigned, 1) END AS seat_position,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM cur_orders o LEFT JOIN cur_trips t ON o.trip_id = t.trip_id
