SELECT status, count(*) AS n_records FROM bookings
WHERE status IS NOT NULL AND status NOT IN ('Booked', 'Finished', 'Cancelled') GROUP BY status
