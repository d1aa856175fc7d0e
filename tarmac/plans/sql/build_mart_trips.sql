SELECT trip_id, origin_city, destination_city, airplane_id, start_timestamp, end_timestamp,
       flight_duration_hours, flight_date, hour_of_day AS flight_hour_of_day,
       day_of_week AS flight_day_of_week, is_weekend AS is_weekend_flight,
       time_of_day_category, route, updated_at
FROM {{build_trips_enriched}} t
