SELECT * FROM track_points
