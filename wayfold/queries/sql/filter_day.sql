SELECT * FROM track_points WHERE time::DATE = DATE '2023-03-03'
