WITH g AS (
  SELECT customer_group_id, type AS group_type, name AS group_name FROM customer_groups
  WHERE customer_group_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_group_id ORDER BY loaded_at DESC) = 1
), c AS (SELECT * FROM {{build_customer_aggregations}} x)
SELECT c.customer_group_id, any_value(g.group_type) AS group_type, any_value(g.group_name) AS group_name,
       count(*) AS customers, count(*) FILTER (WHERE total_bookings > 0) AS active_customers,
       CAST(sum(total_bookings) AS BIGINT) AS total_bookings,
       CAST(sum(total_spent) AS DECIMAL(32,2)) AS total_spent,
       count(*) FILTER (WHERE is_frequent_flyer) AS frequent_flyers,
       count(*) FILTER (WHERE customer_tier = 'Gold') AS gold_customers
FROM c LEFT JOIN g ON c.customer_group_id = g.customer_group_id
GROUP BY c.customer_group_id
