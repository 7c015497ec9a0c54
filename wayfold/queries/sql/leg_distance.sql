SELECT trip, segment, step, previous_time, lat1 AS previous_latitude, lon1 AS previous_longitude,
    previous_elevation, coalesce(km, 0) AS leg_km, seconds AS leg_seconds,
    CASE WHEN seconds > 0 THEN km / seconds * 3600 END AS leg_speed
FROM (${all_legs})
