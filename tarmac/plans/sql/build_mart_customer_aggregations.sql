SELECT * FROM {{build_customer_aggregations}} c
