SELECT DISTINCT trip, segment, step, dayname(time) AS weekday, hour(time) AS hour FROM track_points
