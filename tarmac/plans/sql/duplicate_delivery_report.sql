WITH c AS (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY ALL),
     c2 AS (SELECT *, count(*) AS n FROM customers GROUP BY ALL),
     t2 AS (SELECT *, count(*) AS n FROM trips GROUP BY ALL),
     b2 AS (SELECT *, count(*) AS n FROM bookings GROUP BY ALL),
     g2 AS (SELECT *, count(*) AS n FROM customer_groups GROUP BY ALL),
     a2 AS (SELECT *, count(*) AS n FROM airplanes GROUP BY ALL),
     rows_ AS (
       SELECT 'customers' AS table_name, customer_id AS k, n FROM c2
       UNION ALL SELECT 'trips', trip_id, n FROM t2
       UNION ALL SELECT 'bookings', order_id, n FROM b2
       UNION ALL SELECT 'customer_groups', customer_group_id, n FROM g2
       UNION ALL SELECT 'airplanes', airplane_id, n FROM a2
     ), keys_ AS (
       SELECT table_name, k, count(*) AS versions, max(n) AS max_n, sum(n) AS total FROM rows_ GROUP BY 1, 2
     )
SELECT table_name, CAST(sum(total) AS BIGINT) AS total_rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND max_n > 1) AS keys_with_copies,
       count(*) FILTER (WHERE k IS NOT NULL AND versions >= 2) AS keys_with_versions
FROM keys_ GROUP BY table_name
