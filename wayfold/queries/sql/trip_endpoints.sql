SELECT trip, 'origin' AS role, first_time AS time, first_latitude AS latitude,
    first_longitude AS longitude, first_elevation AS elevation
FROM (${first_last_values})
UNION ALL
SELECT trip, 'destination', time, latitude, longitude, elevation FROM (${last_point})
