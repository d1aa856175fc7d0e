SELECT airplane_id, airplane_model, manufacturer, max_seats, max_weight, max_distance, engine_type,
       airplane_size_category AS aircraft_size_category,
       airplane_range_category AS aircraft_range_category, updated_at
FROM {{build_airplane_details}} d
