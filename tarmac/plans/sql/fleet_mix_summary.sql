SELECT manufacturer, airplane_size_category, airplane_range_category,
       count(DISTINCT airplane_id) AS airplanes, count(*) AS detail_rows,
       CAST(coalesce(sum(max_seats), 0) AS BIGINT) AS total_seats
FROM {{build_airplane_details}} d GROUP BY 1, 2, 3
