WITH rides AS (
    SELECT *, coalesce(seconds BETWEEN 0 AND 600, false) AS continues,
        count(*) FILTER (NOT continues) OVER (PARTITION BY trip ORDER BY seq) - 1 AS ride
    FROM (${timed_legs})
)
SELECT trip, ride, min(time) AS start_time, max(time) AS end_time, count(*) AS points,
    sum(if(continues, km, 0)) AS distance
FROM rides
GROUP BY trip, ride
