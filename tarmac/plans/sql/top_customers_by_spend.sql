SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spent, total_bookings, customer_tier
FROM {{build_customer_aggregations}} c
ORDER BY total_spent DESC, customer_id LIMIT 100
