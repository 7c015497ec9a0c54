SELECT trip, segment, if(count(*) = 1, 'Point', 'LineString') AS geometry_type, count(*) AS points,
    arg_min(time, step) AS start_time, list([longitude, latitude] ORDER BY step) AS coordinates
FROM (${points})
GROUP BY trip, segment
