SELECT dayname(start_time) AS weekday, hour(start_time) AS hour, count(*) AS trips
FROM (${trip_ends})
GROUP BY ALL
