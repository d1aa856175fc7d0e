SELECT 'stg_customers' AS relation_name,
       ['customer_id', 'name', 'customer_group_id', 'email', 'phone_number', 'loaded_at'] AS column_names,
       count(*) AS n_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM customers
UNION ALL
SELECT 'stg_customer_groups', ['customer_group_id', 'type', 'name', 'registry_number', 'loaded_at'],
       count(*), min(loaded_at), max(loaded_at)
FROM customer_groups
UNION ALL
SELECT 'stg_airplanes', ['airplane_id', 'airplane_model', 'manufacturer', 'loaded_at'],
       count(*), min(loaded_at), max(loaded_at)
FROM airplanes
UNION ALL
SELECT 'stg_airplane_models',
       ['manufacturer', 'airplane_model', 'max_seats', 'max_weight', 'max_distance', 'engine_type', 'loaded_at'],
       count(*), min(loaded_at), max(loaded_at)
FROM airplane_models
UNION ALL
SELECT 'stg_trips',
       ['trip_id', 'origin_city', 'destination_city', 'airplane_id', 'start_timestamp', 'end_timestamp', 'loaded_at'],
       count(*), min(loaded_at), max(loaded_at)
FROM trips
UNION ALL
SELECT 'stg_orders',
       ['order_id', 'customer_id', 'trip_id', 'price', 'seat_number_assigned', 'status', 'loaded_at'],
       count(*), min(loaded_at), max(loaded_at)
FROM bookings
