WITH RECURSIVE e AS (
  SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM customers WHERE trim(email) != ''
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b USING (email)
), reach AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM customers
  UNION
  SELECT reach.customer_id, links.b FROM reach JOIN links ON reach.other = links.a
), persons AS (
  SELECT customer_id, min(other) AS person_id FROM reach GROUP BY 1
)
SELECT person_id, list(customer_id ORDER BY customer_id) AS customer_ids, count(*) AS n_accounts,
       CAST(sum(total_bookings) AS BIGINT) AS total_bookings,
       CAST(sum(total_spent) AS DECIMAL(32, 2)) AS total_spent,
       min(first_flight_date) AS first_flight_date, max(last_flight_date) AS last_flight_date
FROM persons JOIN {{build_customer_aggregations}} c USING (customer_id)
GROUP BY 1
