SELECT customer_group_id, type, name, registry_number,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM customer_groups
