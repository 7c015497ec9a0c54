WITH starts AS (
    SELECT city, start_time::DATE AS start_date, distance
    FROM (${trip_metrics})
    JOIN (${origins}) USING (trip)
    WHERE city IS NOT NULL AND start_time IS NOT NULL
), calendar AS (
    SELECT city, unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS start_date
    FROM starts
    GROUP BY city
), days AS (
    SELECT city, start_date, count(distance) AS trips, coalesce(sum(distance), 0) AS total_km
    FROM calendar
    LEFT JOIN starts USING (city, start_date)
    GROUP BY ALL
)
SELECT *, avg(trips) OVER (by_day ROWS 6 PRECEDING) AS mean_7_days,
    trips - lag(trips, 7) OVER by_day AS week_change
FROM days
WINDOW by_day AS (PARTITION BY city ORDER BY start_date)
