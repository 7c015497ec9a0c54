SELECT * EXCLUDE (seq), lag(time) OVER along AS previous_time,
    lag(latitude) OVER along AS previous_latitude, lag(longitude) OVER along AS previous_longitude,
    lag(elevation) OVER along AS previous_elevation
FROM (${points})
WINDOW along AS (PARTITION BY trip ORDER BY seq)
