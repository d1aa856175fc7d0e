WITH t AS (SELECT * FROM {{build_trips_enriched}} x WHERE route IS NOT NULL),
d AS (SELECT airplane_id, sum(max_seats) AS seats FROM {{build_airplane_details}} y GROUP BY 1),
o AS (SELECT trip_id, count(*) AS n, sum(price) AS rev, count(*) FILTER (WHERE is_cancelled) AS c
      FROM {{build_orders_refined}} z WHERE trip_id IS NOT NULL GROUP BY 1)
SELECT t.route, count(*) AS total_flights, CAST(coalesce(sum(d.seats), 0) AS BIGINT) AS seats_offered,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(o.rev), 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(sum(o.c), 0) AS BIGINT) AS cancelled_orders,
       avg(t.flight_duration_hours) AS avg_flight_duration_hours
FROM t LEFT JOIN d ON t.airplane_id = d.airplane_id LEFT JOIN o ON t.trip_id = o.trip_id
GROUP BY t.route
