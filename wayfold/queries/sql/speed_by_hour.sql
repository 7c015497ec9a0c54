SELECT hour(start_time) AS hour, count(*) AS trips, avg(average_speed) AS mean_speed,
    median(average_speed) AS median_speed
FROM (${trip_metrics})
GROUP BY ALL
