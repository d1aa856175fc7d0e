WITH cur_orders AS (
  SELECT * FROM bookings WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT o.*, list_filter([
    CASE WHEN customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN trip_id IS NULL THEN 'null_trip' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) THEN 'unknown_trip' END,
    CASE WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN status IS NULL THEN 'null_status' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('Booked', 'Finished', 'Cancelled') THEN 'bad_status' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM cur_orders o
)
SELECT * FROM r WHERE len(reasons) > 0
