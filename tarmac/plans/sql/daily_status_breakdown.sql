SELECT flight_date,
       CAST(coalesce(sum(price) FILTER (WHERE is_active), 0) AS DECIMAL(22,2)) AS active_revenue,
       CAST(coalesce(sum(price) FILTER (WHERE is_completed), 0) AS DECIMAL(22,2)) AS completed_revenue,
       CAST(coalesce(sum(price) FILTER (WHERE is_cancelled), 0) AS DECIMAL(22,2)) AS cancelled_revenue,
       count(*) FILTER (WHERE is_active) AS orders_active,
       count(*) FILTER (WHERE is_completed) AS orders_completed,
       count(*) FILTER (WHERE is_cancelled) AS orders_cancelled,
       count(*) FILTER (WHERE NOT (is_active OR is_completed OR is_cancelled)) AS orders_other
FROM {{build_orders_refined}} r
WHERE flight_date IS NOT NULL
GROUP BY flight_date
