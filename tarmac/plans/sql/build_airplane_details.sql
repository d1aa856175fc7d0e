SELECT a.airplane_id, a.airplane_model, a.manufacturer, m.max_seats, m.max_weight,
       m.max_distance, m.engine_type,
       CASE WHEN m.max_seats <= 50 THEN 'Small' WHEN m.max_seats <= 100 THEN 'Medium'
            WHEN m.max_seats <= 200 THEN 'Large' WHEN m.max_seats <= 400 THEN 'Very Large' END
         AS airplane_size_category,
       CASE WHEN m.max_distance <= 2500 THEN 'Short-haul' WHEN m.max_distance <= 5000 THEN 'Medium-haul'
            WHEN m.max_distance <= 10000 THEN 'Long-haul' WHEN m.max_distance > 10000 THEN 'Ultra-long-haul' END
         AS airplane_range_category,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM airplanes a
LEFT JOIN airplane_models m ON a.manufacturer = m.manufacturer AND a.airplane_model = m.airplane_model
