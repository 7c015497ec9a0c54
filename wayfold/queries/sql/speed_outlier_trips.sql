WITH speeds AS (
    SELECT trip, hour(start_time) AS hour, average_speed,
        median(average_speed) OVER (PARTITION BY hour) AS median_speed
    FROM (${trip_metrics})
    WHERE elapsed_time > 0
)
SELECT *, greatest(1, median(abs(average_speed - median_speed)) OVER (PARTITION BY hour)) AS spread
FROM speeds
QUALIFY abs(average_speed - median_speed) > 3 * spread
