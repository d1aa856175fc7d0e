SELECT * FROM (
  SELECT customer_group_id,
         CAST(row_number() OVER (PARTITION BY customer_group_id
              ORDER BY total_bookings DESC, total_spent DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_bookings, total_spent
  FROM {{build_customer_aggregations}} c WHERE total_bookings > 0
) x WHERE rank <= 5
