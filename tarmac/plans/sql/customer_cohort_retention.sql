WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', flight_date) AS DATE) AS m
  FROM {{build_orders_refined}} r
  WHERE customer_id IS NOT NULL AND flight_date IS NOT NULL AND status IN ('Booked', 'Finished')
), c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_after,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2
