SELECT customer_id, name, customer_group_id, email, phone_number, loaded_at
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1
