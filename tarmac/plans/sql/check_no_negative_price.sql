SELECT price AS value, count(*) AS count_negative_values FROM bookings WHERE price < 0 GROUP BY price
