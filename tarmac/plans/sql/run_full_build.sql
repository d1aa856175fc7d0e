SELECT 'orders_refined' AS table_name, (SELECT count(*) FROM {{build_orders_refined}} a) AS row_count
UNION ALL SELECT 'trips_enriched', (SELECT count(*) FROM {{build_trips_enriched}} b)
UNION ALL SELECT 'airplane_details', (SELECT count(*) FROM {{build_airplane_details}} c)
UNION ALL SELECT 'date_dimension', CAST(DATE '2026-07-01' - DATE '2024-08-01' AS BIGINT)
UNION ALL SELECT 'customer_aggregations', (SELECT count(*) FROM {{build_customer_aggregations}} d)
UNION ALL SELECT 'daily_aggregations', CAST(DATE '2026-07-01' - DATE '2024-08-01' AS BIGINT)
UNION ALL SELECT 'mart_orders', (SELECT count(*) FROM {{build_orders_refined}} e)
UNION ALL SELECT 'mart_trips', (SELECT count(*) FROM {{build_trips_enriched}} f)
UNION ALL SELECT 'mart_airplanes', (SELECT count(*) FROM {{build_airplane_details}} g)
UNION ALL SELECT 'mart_customer_aggregations', (SELECT count(*) FROM {{build_customer_aggregations}} h)
UNION ALL SELECT 'mart_customer_groups', (SELECT count(*) FROM customer_groups)
