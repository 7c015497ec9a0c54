SELECT date_trunc('minute', time) AS time, max(trip) AS trip, max(step) AS step,
    max(latitude) AS latitude, max(longitude) AS longitude, max(elevation) AS elevation
FROM track_points
WHERE time IS NOT NULL
GROUP BY 1
HAVING count(track_points.elevation) > 0
