WITH cur_orders AS (
  SELECT * FROM bookings WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), spine AS (
  SELECT CAST(d AS DATE) AS aggregation_date
  FROM range(DATE '2024-08-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)
), details AS (
  SELECT a.airplane_id, a.manufacturer, m.max_seats,
         CASE WHEN m.max_seats <= 50 THEN 'Small' WHEN m.max_seats <= 100 THEN 'Medium'
              WHEN m.max_seats <= 200 THEN 'Large' WHEN m.max_seats <= 400 THEN 'Very Large' END AS size_cat
  FROM airplanes a LEFT JOIN airplane_models m
    ON a.manufacturer = m.manufacturer AND a.airplane_model = m.airplane_model
), trips_e AS (
  SELECT trip_id, airplane_id,
         CAST(timezone('UTC', start_timestamp) AS DATE) AS flight_date,
         (floor(epoch(end_timestamp)) - floor(epoch(start_timestamp))) / 3600.0 AS dur,
         dayofweek(timezone('UTC', start_timestamp)) IN (0, 6) AS wknd,
         hour(timezone('UTC', start_timestamp)) AS h,
         origin_city || ' - ' || destination_city AS route
  FROM cur_trips
), fm AS (
  SELECT t.flight_date AS aggregation_date,
         count(*) AS total_flights,
         count(DISTINCT t.airplane_id) AS unique_airplanes_used,
         count(DISTINCT t.route) AS unique_routes,
         avg(t.dur) AS avg_flight_duration_hours,
         count(*) FILTER (WHERE t.wknd) AS weekend_flights,
         count(*) FILTER (WHERE t.h BETWEEN 6 AND 11) AS morning_flights,
         count(*) FILTER (WHERE t.h BETWEEN 12 AND 18) AS afternoon_flights,
         count(*) FILTER (WHERE t.h BETWEEN 19 AND 23) AS night_flights,
         count(*) FILTER (WHERE t.h BETWEEN 1 AND 5) AS dawn_flights,
         avg(d.max_seats) AS avg_airplane_capacity_used,
         count(*) FILTER (WHERE d.manufacturer = 'Boeing') AS boeing_airplane_count,
         count(*) FILTER (WHERE d.manufacturer = 'Airbus') AS airbus_airplane_count,
         count(*) FILTER (WHERE d.manufacturer = 'Embraer') AS embraer_airplane_count,
         count(*) FILTER (WHERE d.manufacturer = 'Bombardier') AS bombardier_airplane_count,
         count(*) FILTER (WHERE d.manufacturer = 'Gulfstream') AS gulfstream_airplane_count,
         count(*) FILTER (WHERE d.size_cat = 'Very Large') AS very_large_airplane_flights,
         count(*) FILTER (WHERE d.size_cat = 'Large') AS large_airplane_flights,
         count(*) FILTER (WHERE d.size_cat = 'Medium') AS medium_airplane_flights,
         count(*) FILTER (WHERE d.size_cat = 'Small') AS small_airplane_flights
  FROM trips_e t LEFT JOIN details d ON t.airplane_id = d.airplane_id
  GROUP BY t.flight_date
), refined AS (
  SELECT o.customer_id, o.trip_id, o.price, o.status,
         CAST(timezone('UTC', t.start_timestamp) AS DATE) AS flight_date
  FROM cur_orders o LEFT JOIN cur_trips t ON o.trip_id = t.trip_id
), bm AS (
  SELECT flight_date AS aggregation_date,
         count(DISTINCT customer_id) AS customers_who_booked,
         sum(price) AS total_revenue,
         CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT trip_id), 0) AS avg_revenue_per_trip,
         sum(price) FILTER (WHERE status = 'Finished') AS completed_revenue,
         sum(price) FILTER (WHERE status = 'Cancelled') AS cancelled_revenue,
         sum(price) / count(price) AS avg_booking_price,
         min(price) AS min_booking_price, max(price) AS max_booking_price,
         count(*) FILTER (WHERE status = 'Booked') AS orders_active,
         count(*) FILTER (WHERE status = 'Finished') AS orders_completed,
         count(*) FILTER (WHERE status = 'Cancelled') AS orders_cancelled
  FROM refined WHERE flight_date IS NOT NULL GROUP BY flight_date
), j AS (
  SELECT s.aggregation_date, fm.*, bm.* EXCLUDE (aggregation_date),
         bm.total_revenue AS raw_revenue
  FROM spine s LEFT JOIN fm ON s.aggregation_date = fm.aggregation_date
  LEFT JOIN bm ON s.aggregation_date = bm.aggregation_date
)
SELECT s_date AS aggregation_date, * EXCLUDE (s_date) FROM (
SELECT j.aggregation_date AS s_date,
  CAST(coalesce(total_flights, 0) AS BIGINT) AS total_flights,
  CAST(coalesce(unique_airplanes_used, 0) AS BIGINT) AS unique_airplanes_used,
  CAST(coalesce(unique_routes, 0) AS BIGINT) AS unique_routes,
  avg_flight_duration_hours,
  CAST(coalesce(weekend_flights, 0) AS BIGINT) AS weekend_flights,
  CAST(coalesce(morning_flights, 0) AS BIGINT) AS morning_flights,
  CAST(coalesce(afternoon_flights, 0) AS BIGINT) AS afternoon_flights,
  CAST(coalesce(night_flights, 0) AS BIGINT) AS night_flights,
  CAST(coalesce(dawn_flights, 0) AS BIGINT) AS dawn_flights,
  avg_airplane_capacity_used,
  CAST(coalesce(boeing_airplane_count, 0) AS BIGINT) AS boeing_airplane_count,
  CAST(coalesce(airbus_airplane_count, 0) AS BIGINT) AS airbus_airplane_count,
  CAST(coalesce(embraer_airplane_count, 0) AS BIGINT) AS embraer_airplane_count,
  CAST(coalesce(bombardier_airplane_count, 0) AS BIGINT) AS bombardier_airplane_count,
  CAST(coalesce(gulfstream_airplane_count, 0) AS BIGINT) AS gulfstream_airplane_count,
  CAST(coalesce(very_large_airplane_flights, 0) AS BIGINT) AS very_large_airplane_flights,
  CAST(coalesce(large_airplane_flights, 0) AS BIGINT) AS large_airplane_flights,
  CAST(coalesce(medium_airplane_flights, 0) AS BIGINT) AS medium_airplane_flights,
  CAST(coalesce(small_airplane_flights, 0) AS BIGINT) AS small_airplane_flights,
  CAST(coalesce(customers_who_booked, 0) AS BIGINT) AS customers_who_booked,
  CAST(coalesce(total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
  avg_revenue_per_trip,
  CAST(coalesce(completed_revenue, 0) AS DECIMAL(22,2)) AS completed_revenue,
  CAST(coalesce(cancelled_revenue, 0) AS DECIMAL(22,2)) AS cancelled_revenue,
  CAST(avg_booking_price AS DOUBLE) AS avg_booking_price,
  min_booking_price, max_booking_price,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_5days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_7days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_15days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_30days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_60days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_90days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_180days_revenue,
  CAST(sum(raw_revenue) OVER (ORDER BY j.aggregation_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_365days_revenue,
  CAST(coalesce(orders_active, 0) AS BIGINT) AS orders_active,
  CAST(coalesce(orders_completed, 0) AS BIGINT) AS orders_completed,
  CAST(coalesce(orders_cancelled, 0) AS BIGINT) AS orders_cancelled,
  CASE WHEN coalesce(orders_active, 0) + coalesce(orders_completed, 0) + coalesce(orders_cancelled, 0) > 0
       THEN coalesce(orders_completed, 0) / (coalesce(orders_active, 0) + coalesce(orders_completed, 0) + coalesce(orders_cancelled, 0))
       ELSE 0.0 END AS completion_rate,
  CASE WHEN coalesce(orders_active, 0) + coalesce(orders_completed, 0) + coalesce(orders_cancelled, 0) > 0
       THEN coalesce(orders_cancelled, 0) / (coalesce(orders_active, 0) + coalesce(orders_completed, 0) + coalesce(orders_cancelled, 0))
       ELSE 0.0 END AS cancellation_rate,
  CASE WHEN coalesce(total_flights, 0) > 0 THEN coalesce(customers_who_booked, 0) / total_flights END AS avg_customers_per_flight,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM j) x
ORDER BY aggregation_date
