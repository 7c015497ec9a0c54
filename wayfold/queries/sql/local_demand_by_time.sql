WITH zoned AS (
    SELECT time, if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, 'UTC') AS time_zone
    FROM (${origins})
    WHERE time IS NOT NULL
)
SELECT time_zone, dayname(local_start) AS weekday, hour(local_start) AS hour, count(*) AS trips
FROM (SELECT time_zone, timezone(time_zone, timezone('UTC', time)) AS local_start FROM zoned)
GROUP BY ALL
