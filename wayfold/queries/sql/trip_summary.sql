WITH measured AS (
    SELECT unnest(['distance', 'elapsed_time', 'average_speed']) AS measure,
        unnest([distance, elapsed_time, average_speed]) AS value, trip
    FROM (${trip_metrics})
)
SELECT measure, count(trip) AS trips, count(value) AS known, sum(value) AS total, avg(value) AS mean,
    min(value) AS minimum, median(value) AS median, max(value) AS maximum
FROM (VALUES ('distance'), ('elapsed_time'), ('average_speed')) AS measures (measure)
LEFT JOIN measured USING (measure)
GROUP BY measure
