SELECT customer_tier, count(*) AS customers,
       count(*) FILTER (WHERE total_bookings > 0) AS customers_with_orders,
       CAST(sum(total_spent) AS DECIMAL(32,2)) AS total_spent,
       avg(cancellation_rate) AS avg_cancellation_rate
FROM {{build_customer_aggregations}} c GROUP BY customer_tier
