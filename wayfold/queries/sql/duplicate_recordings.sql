WITH contents AS (
    SELECT trip, list((time, latitude, longitude, elevation) ORDER BY seq) AS content
    FROM (${points})
    GROUP BY trip
)
SELECT trip, min(trip) OVER alike AS kept_trip, count(*) OVER alike AS copies
FROM contents
WINDOW alike AS (PARTITION BY content)
