-- arg_min and arg_max pass over nulls.
SELECT trip,
    arg_min(time, seq) AS first_time, arg_min(latitude, seq) AS first_latitude,
    arg_min(longitude, seq) AS first_longitude, arg_min(elevation, seq) AS first_elevation,
    arg_max(time, seq) AS last_time, arg_max(latitude, seq) AS last_latitude,
    arg_max(longitude, seq) AS last_longitude, arg_max(elevation, seq) AS last_elevation
FROM (${points})
GROUP BY trip
