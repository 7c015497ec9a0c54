SELECT * FROM track_points WHERE COLUMNS(*) IS NOT NULL
