WITH f AS (
  SELECT DISTINCT customer_id, flight_date FROM {{build_orders_refined}} r
  WHERE customer_id IS NOT NULL AND flight_date IS NOT NULL AND NOT is_cancelled
)
SELECT customer_id, flight_date,
       CAST(row_number() OVER w AS INTEGER) AS flight_number,
       CAST(flight_date - lag(flight_date) OVER w AS INTEGER) AS days_since_previous,
       CAST(lead(flight_date) OVER w - flight_date AS INTEGER) AS days_until_next
FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY flight_date)
