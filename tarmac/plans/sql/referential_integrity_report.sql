WITH cur_orders AS (
  SELECT * FROM bookings WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), cur_customers AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1
)
SELECT 'bookings_customer' AS link_name, count(*) AS child_rows,
       count(*) FILTER (WHERE o.customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM cur_customers)) AS dangling_refs,
       count(DISTINCT o.customer_id) FILTER (WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM cur_customers)) AS distinct_dangling
FROM cur_orders o
UNION ALL
SELECT 'bookings_trip', count(*), count(*) FILTER (WHERE trip_id IS NULL),
       count(*) FILTER (WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM cur_trips)),
       count(DISTINCT trip_id) FILTER (WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM cur_trips))
FROM cur_orders
UNION ALL
SELECT 'trips_airplane', count(*), count(*) FILTER (WHERE airplane_id IS NULL),
       count(*) FILTER (WHERE airplane_id IS NOT NULL AND airplane_id NOT IN (SELECT airplane_id FROM airplanes WHERE airplane_id IS NOT NULL)),
       count(DISTINCT airplane_id) FILTER (WHERE airplane_id IS NOT NULL AND airplane_id NOT IN (SELECT airplane_id FROM airplanes WHERE airplane_id IS NOT NULL))
FROM cur_trips
UNION ALL
SELECT 'customers_group', count(*), count(*) FILTER (WHERE customer_group_id IS NULL),
       count(*) FILTER (WHERE customer_group_id IS NOT NULL AND customer_group_id NOT IN (SELECT customer_group_id FROM customer_groups WHERE customer_group_id IS NOT NULL)),
       count(DISTINCT customer_group_id) FILTER (WHERE customer_group_id IS NOT NULL AND customer_group_id NOT IN (SELECT customer_group_id FROM customer_groups WHERE customer_group_id IS NOT NULL))
FROM cur_customers
UNION ALL
SELECT 'airplanes_model', count(*), count(*) FILTER (WHERE manufacturer IS NULL OR airplane_model IS NULL),
       count(*) FILTER (WHERE manufacturer IS NOT NULL AND airplane_model IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM airplane_models m WHERE m.manufacturer = a.manufacturer AND m.airplane_model = a.airplane_model)),
       count(DISTINCT (manufacturer, airplane_model)) FILTER (WHERE manufacturer IS NOT NULL AND airplane_model IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM airplane_models m WHERE m.manufacturer = a.manufacturer AND m.airplane_model = a.airplane_model))
FROM airplanes a
