WITH f AS (
  SELECT CAST(date_trunc('week', flight_date) AS DATE) AS week_start, count(*) AS total_flights
  FROM {{build_trips_enriched}} t WHERE flight_date IS NOT NULL GROUP BY 1
), o AS (
  SELECT CAST(date_trunc('week', flight_date) AS DATE) AS week_start, count(*) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers, sum(price) AS total_revenue,
         count(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
         sum(price) / count(price) AS avg_booking_price
  FROM {{build_orders_refined}} r WHERE flight_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(f.week_start, o.week_start) AS week_start,
       CAST(coalesce(total_flights, 0) AS BIGINT) AS total_flights,
       CAST(coalesce(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(unique_customers, 0) AS BIGINT) AS unique_customers,
       CAST(coalesce(total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
       CAST(avg_booking_price AS DOUBLE) AS avg_booking_price
FROM f FULL OUTER JOIN o ON f.week_start = o.week_start
