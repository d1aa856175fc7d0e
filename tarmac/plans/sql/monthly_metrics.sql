WITH f AS (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month_start, count(*) AS total_flights,
         count(DISTINCT route) AS unique_routes
  FROM {{build_trips_enriched}} t WHERE flight_date IS NOT NULL GROUP BY 1
), o AS (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month_start, count(*) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers, sum(price) AS total_revenue,
         sum(price) FILTER (WHERE is_completed) AS completed_revenue,
         count(*) FILTER (WHERE is_cancelled) AS cancelled,
         count(*) FILTER (WHERE is_active OR is_completed OR is_cancelled) AS flagged
  FROM {{build_orders_refined}} r WHERE flight_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(f.month_start, o.month_start) AS month_start,
       CAST(coalesce(total_flights, 0) AS BIGINT) AS total_flights,
       CAST(coalesce(unique_routes, 0) AS BIGINT) AS unique_routes,
       CAST(coalesce(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(unique_customers, 0) AS BIGINT) AS unique_customers,
       CAST(coalesce(total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(completed_revenue, 0) AS DECIMAL(22,2)) AS completed_revenue,
       CASE WHEN coalesce(flagged, 0) > 0 THEN cancelled / flagged ELSE 0.0 END AS cancellation_rate
FROM f FULL OUTER JOIN o ON f.month_start = o.month_start
