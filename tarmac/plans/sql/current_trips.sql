SELECT trip_id, origin_city, destination_city, airplane_id, start_timestamp, end_timestamp, loaded_at
FROM trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
