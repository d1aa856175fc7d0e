WITH rev AS (
  SELECT trip_id, sum(price) AS r FROM {{build_orders_refined}} o WHERE trip_id IS NOT NULL GROUP BY 1
)
SELECT t.airplane_id, CAST(date_trunc('month', t.flight_date) AS DATE) AS month_start,
       count(*) AS flights,
       sum(t.flight_duration_hours) FILTER (WHERE t.flight_duration_hours >= 0) AS block_hours,
       CAST(coalesce(sum(rev.r), 0) AS DECIMAL(22,2)) AS revenue,
       t.airplane_id IN (SELECT airplane_id FROM airplanes WHERE airplane_id IS NOT NULL) AS known_airplane
FROM {{build_trips_enriched}} t LEFT JOIN rev ON t.trip_id = rev.trip_id
WHERE t.airplane_id IS NOT NULL
GROUP BY 1, 2
