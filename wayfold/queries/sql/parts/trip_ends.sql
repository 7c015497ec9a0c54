SELECT trip,
    first(time ORDER BY seq) FILTER (time IS NOT NULL) AS start_time,
    last(time ORDER BY seq) FILTER (time IS NOT NULL) AS end_time
FROM (${points})
GROUP BY trip
