WITH u AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'customer_groups', 'customer_group_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_group_id FROM customer_groups WHERE customer_group_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'airplanes', 'airplane_id', 'unique',
         (SELECT count(*) FROM (SELECT airplane_id FROM airplanes WHERE airplane_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'trips', 'trip_id', 'unique',
         (SELECT count(*) FROM (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'bookings', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM bookings WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
), n AS (
  SELECT 'customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
  UNION ALL SELECT 'customer_groups', 'customer_group_id', 'not_null', count(*) FILTER (WHERE customer_group_id IS NULL) FROM customer_groups
  UNION ALL SELECT 'airplanes', 'airplane_id', 'not_null', count(*) FILTER (WHERE airplane_id IS NULL) FROM airplanes
  UNION ALL SELECT 'airplane_models', 'manufacturer', 'not_null', count(*) FILTER (WHERE manufacturer IS NULL) FROM airplane_models
  UNION ALL SELECT 'airplane_models', 'airplane_model', 'not_null', count(*) FILTER (WHERE airplane_model IS NULL) FROM airplane_models
  UNION ALL SELECT 'airplane_models', 'max_seats', 'not_null', count(*) FILTER (WHERE max_seats IS NULL) FROM airplane_models
  UNION ALL SELECT 'airplane_models', 'max_seats', 'accepted_range', count(*) FILTER (WHERE max_seats < 1) FROM airplane_models
  UNION ALL SELECT 'trips', 'trip_id', 'not_null', count(*) FILTER (WHERE trip_id IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'origin_city', 'not_null', count(*) FILTER (WHERE origin_city IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'destination_city', 'not_null', count(*) FILTER (WHERE destination_city IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'airplane_id', 'not_null', count(*) FILTER (WHERE airplane_id IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'start_timestamp', 'not_null', count(*) FILTER (WHERE start_timestamp IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'end_timestamp', 'not_null', count(*) FILTER (WHERE end_timestamp IS NULL) FROM trips
  UNION ALL SELECT 'bookings', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM bookings
  UNION ALL SELECT 'bookings', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM bookings
  UNION ALL SELECT 'bookings', 'trip_id', 'not_null', count(*) FILTER (WHERE trip_id IS NULL) FROM bookings
  UNION ALL SELECT 'bookings', 'status', 'not_null', count(*) FILTER (WHERE status IS NULL) FROM bookings
  UNION ALL SELECT 'bookings', 'price', 'no_negative_values', count(*) FILTER (WHERE price < 0) FROM bookings
  UNION ALL SELECT 'bookings', 'status', 'accepted_values', count(*) FILTER (WHERE status NOT IN ('Booked', 'Finished', 'Cancelled')) FROM bookings
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (SELECT * FROM u UNION ALL SELECT * FROM n) x
