SELECT order_id, customer_id, trip_id, price, seat_number_assigned, status, loaded_at
FROM bookings
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
