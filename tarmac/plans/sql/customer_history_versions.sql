WITH d AS (
  SELECT DISTINCT customer_id, name, customer_group_id, email, phone_number, loaded_at
  FROM customers WHERE customer_id IS NOT NULL
), c AS (
  SELECT *, row_number() OVER w = 1
            OR name IS DISTINCT FROM lag(name) OVER w
            OR customer_group_id IS DISTINCT FROM lag(customer_group_id) OVER w
            OR email IS DISTINCT FROM lag(email) OVER w
            OR phone_number IS DISTINCT FROM lag(phone_number) OVER w AS changed
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, name, customer_group_id, email, phone_number)
), k AS (SELECT * FROM c WHERE changed)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, customer_group_id, email, phone_number,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
