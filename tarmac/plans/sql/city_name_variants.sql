WITH cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT trip_id, origin_city AS city FROM cur_trips WHERE origin_city IS NOT NULL
  UNION ALL
  SELECT trip_id, destination_city FROM cur_trips WHERE destination_city IS NOT NULL
), n AS (
  SELECT trip_id, city, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_normalized FROM c
), s AS (
  SELECT city_normalized, count(DISTINCT city) AS n_spellings, list_sort(list(DISTINCT city)) AS spellings,
         count(DISTINCT trip_id) AS trips
  FROM n GROUP BY 1
)
SELECT city_normalized, n_spellings, spellings, trips FROM s WHERE n_spellings >= 2
