WITH cur_orders AS (
  SELECT * FROM bookings WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), cur_customers AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1
), refined AS (
  SELECT o.customer_id, o.price, o.status,
         CAST(timezone('UTC', t.start_timestamp) AS DATE) AS flight_date
  FROM cur_orders o LEFT JOIN cur_trips t ON o.trip_id = t.trip_id
), metrics AS (
  SELECT customer_id, count(*) AS total_bookings, sum(price) AS total_spent,
         sum(price) / count(price) AS avg_booking_value,
         min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date,
         count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_bookings
  FROM refined WHERE customer_id IS NOT NULL GROUP BY customer_id
), tenure AS (
  SELECT *,
    CAST(trunc((year(DATE '2026-07-01') - year(first_flight_date)) * 12
         + month(DATE '2026-07-01') - month(first_flight_date)
         + CASE WHEN DATE '2026-07-01' = last_day(DATE '2026-07-01') AND first_flight_date = last_day(first_flight_date)
                THEN 0 ELSE (day(DATE '2026-07-01') - day(first_flight_date)) / 31.0 END) AS INTEGER) AS m
  FROM metrics
), tiers AS (
  SELECT *,
    CASE WHEN m IS NULL OR m = 0 THEN NULL
         WHEN total_bookings / m <= 0.1 THEN 'Ocasional'
         WHEN total_bookings / m <= 0.2 THEN 'Regular'
         WHEN total_bookings / m <= 0.5 THEN 'Frequent'
         WHEN total_bookings / m <= 1 THEN 'VIP'
         ELSE 'Gold' END AS customer_tier
  FROM tenure
)
SELECT c.customer_id, c.name, c.customer_group_id, c.email, c.phone_number,
       CAST(coalesce(t.total_bookings, 0) AS BIGINT) AS total_bookings,
       CAST(coalesce(t.total_spent, 0) AS DECIMAL(22,2)) AS total_spent,
       CAST(coalesce(t.avg_booking_value, 0) AS DOUBLE) AS avg_booking_value,
       t.first_flight_date, t.last_flight_date,
       CAST(DATE '2026-07-01' - t.last_flight_date AS INTEGER) AS days_since_last_booking,
       t.customer_tier,
       coalesce(t.customer_tier IN ('Frequent', 'VIP', 'Gold'), false) AS is_frequent_flyer,
       coalesce(t.cancelled_bookings / t.total_bookings, 0.0) AS cancellation_rate,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM cur_customers c LEFT JOIN tiers t ON c.customer_id = t.customer_id
