WITH c AS (
  SELECT t.route, count(*) AS n
  FROM {{build_orders_refined}} r JOIN {{build_trips_enriched}} t ON r.trip_id = t.trip_id
  WHERE t.route IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, route) AS INTEGER) AS rank, route, n AS est_orders
FROM c ORDER BY n DESC, route LIMIT 20
