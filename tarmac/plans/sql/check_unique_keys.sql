SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS n_records FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customer_groups', customer_group_id, count(*) FROM customer_groups WHERE customer_group_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'airplanes', airplane_id, count(*) FROM airplanes WHERE airplane_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'trips', trip_id, count(*) FROM trips WHERE trip_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'bookings', order_id, count(*) FROM bookings WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
