SELECT t.route, r.flight_date, count(*) AS total_orders,
       CAST(coalesce(sum(r.price), 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(sum(r.price) FILTER (WHERE r.is_cancelled), 0) AS DECIMAL(22,2)) AS cancelled_revenue,
       count(DISTINCT r.customer_id) AS distinct_customers
FROM {{build_orders_refined}} r JOIN {{build_trips_enriched}} t ON r.trip_id = t.trip_id
WHERE t.route IS NOT NULL
GROUP BY t.route, r.flight_date
