WITH d AS (
  SELECT * FROM {{build_airplane_details}} x
  QUALIFY row_number() OVER (PARTITION BY airplane_id ORDER BY max_seats DESC NULLS LAST) = 1
), f AS (
  SELECT r.price, CAST(date_trunc('month', r.flight_date) AS DATE) AS month_start,
         d.manufacturer, d.airplane_size_category AS size_class
  FROM {{build_orders_refined}} r
  LEFT JOIN {{build_trips_enriched}} t ON r.trip_id = t.trip_id
  LEFT JOIN d ON t.airplane_id = d.airplane_id
  WHERE r.flight_date IS NOT NULL
)
SELECT CAST(CASE grouping(manufacturer, size_class, month_start) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       manufacturer, size_class, month_start, count(*) AS orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
FROM f GROUP BY ROLLUP (manufacturer, size_class, month_start)
