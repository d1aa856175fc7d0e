WITH cur_customers AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1
), p AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized, customer_id
  FROM cur_customers WHERE email IS NOT NULL
)
SELECT email_normalized, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM p GROUP BY 1 HAVING count(*) >= 2
