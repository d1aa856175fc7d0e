SELECT order_id, customer_id, trip_id, flight_date AS flight_date_key, price, seat_number_assigned,
       status, seat_row, seat_position, is_completed, is_cancelled, updated_at
FROM {{build_orders_refined}} r
