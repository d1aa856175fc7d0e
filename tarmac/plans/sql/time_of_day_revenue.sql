SELECT t.day_of_week, t.time_of_day_category, count(*) AS orders,
       CAST(coalesce(sum(r.price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(r.price) / count(r.price) AS DOUBLE) AS avg_price
FROM {{build_orders_refined}} r JOIN {{build_trips_enriched}} t ON r.trip_id = t.trip_id
GROUP BY 1, 2
