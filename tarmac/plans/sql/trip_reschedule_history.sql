WITH d AS (SELECT DISTINCT * FROM trips WHERE trip_id IS NOT NULL),
p AS (
  SELECT trip_id, loaded_at AS changed_at,
         lag(start_timestamp) OVER w AS old_start, start_timestamp AS new_start,
         lag(end_timestamp) OVER w AS old_end, end_timestamp AS new_end,
         row_number() OVER w > 1 AS has_prev
  FROM d WINDOW w AS (PARTITION BY trip_id ORDER BY loaded_at, origin_city, destination_city, airplane_id, start_timestamp, end_timestamp)
)
SELECT trip_id, changed_at, old_start, new_start, old_end, new_end,
       CAST(trunc((epoch_us(new_start) - epoch_us(old_start)) / 60000000.0) AS BIGINT) AS shift_minutes
FROM p WHERE has_prev AND (new_start IS DISTINCT FROM old_start OR new_end IS DISTINCT FROM old_end)
