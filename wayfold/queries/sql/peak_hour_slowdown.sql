WITH speeds AS (
    SELECT city, hour(start_time) AS hour, average_speed, count(*) OVER (PARTITION BY city, hour) AS trips
    FROM (${trip_metrics})
    JOIN (${origins}) USING (trip)
    WHERE elapsed_time > 0 AND city IS NOT NULL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY trips DESC, hour) <= 4 AS is_peak FROM speeds
)
SELECT city, array_to_string(list_sort(list(DISTINCT hour) FILTER (is_peak)), ',') AS peak_hours,
    count(*) FILTER (is_peak) AS peak_trips, count(*) FILTER (NOT is_peak) AS other_trips,
    median(average_speed) FILTER (is_peak) AS peak_speed,
    median(average_speed) FILTER (NOT is_peak) AS other_speed,
    peak_speed / nullif(other_speed, 0) AS speed_ratio
FROM ranked
GROUP BY city
