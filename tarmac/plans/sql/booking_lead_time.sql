WITH cur_trips AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
), o AS (
  SELECT order_id, min(loaded_at) AS first_seen, arg_max(trip_id, loaded_at) AS trip_id
  FROM bookings WHERE order_id IS NOT NULL GROUP BY 1
), l AS (
  SELECT CAST(date_trunc('month', timezone('UTC', t.start_timestamp)) AS DATE) AS month_start,
         CAST(trunc((epoch_us(t.start_timestamp) - epoch_us(o.first_seen)) / 86400000000.0) AS BIGINT) AS lead_days
  FROM o JOIN cur_trips t ON o.trip_id = t.trip_id
)
SELECT month_start, count(*) AS orders, avg(lead_days) AS avg_lead_days, max(lead_days) AS max_lead_days,
       count(*) FILTER (WHERE lead_days < 0) AS negative_lead_orders
FROM l GROUP BY 1
