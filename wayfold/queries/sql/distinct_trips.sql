SELECT DISTINCT trip, trip IN (SELECT trip FROM (${resample_minute_max})) AS in_resample FROM track_points
