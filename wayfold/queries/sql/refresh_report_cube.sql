SELECT grouping(origin_city) = 0 AS by_city, grouping(origin_weekday) = 0 AS by_weekday,
    grouping(origin_hour) = 0 AS by_hour, origin_city, origin_weekday, origin_hour, count(*) AS trips,
    sum(distance) AS total_km, sum(elapsed_time)::BIGINT AS total_minutes, avg(average_speed) AS mean_speed
FROM (${trip_table})
GROUP BY CUBE (origin_city, origin_weekday, origin_hour)
HAVING count(*) > 0
