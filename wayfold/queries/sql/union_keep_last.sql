SELECT false AS resampled, trip, latitude, longitude, elevation,
    date_trunc('second', last(time ORDER BY segment, step)) AS time
FROM track_points
GROUP BY trip, latitude, longitude, elevation
UNION ALL
SELECT true, trip, latitude, longitude, elevation, max(time)
FROM (${resample_minute_max})
GROUP BY trip, latitude, longitude, elevation
