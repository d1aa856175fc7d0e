SELECT * FROM airplane_models WHERE max_seats < 1
