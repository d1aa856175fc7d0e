WITH k AS (
  SELECT manufacturer, airplane_model,
         count(DISTINCT (max_seats, max_weight, max_distance, engine_type)) AS n_specs,
         min(max_seats) AS min_seats, max(max_seats) AS max_seats_seen
  FROM airplane_models GROUP BY 1, 2 HAVING count(DISTINCT (max_seats, max_weight, max_distance, engine_type)) >= 2
)
SELECT k.*, (SELECT count(*) FROM airplanes a
             WHERE a.manufacturer = k.manufacturer AND a.airplane_model = k.airplane_model) AS airplanes_affected
FROM k
