SELECT * FROM track_points WHERE trip = 'data/01_raw/ring-shuttle-logger.gpx'
