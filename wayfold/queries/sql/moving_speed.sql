WITH kinds AS (
    SELECT *, CASE
        WHEN seconds > 300 THEN 'paused'
        WHEN seconds > 0 THEN if(km / seconds * 3600 >= 1, 'moving', 'standing')
    END AS kind
    FROM (${timed_legs})
)
SELECT trip, sum(if(kind = 'moving', seconds, 0)) AS moving_seconds,
    sum(if(kind = 'standing', seconds, 0)) AS standing_seconds,
    sum(if(kind = 'paused', seconds, 0)) AS paused_seconds, sum(if(kind = 'moving', km, 0)) AS moving_km,
    moving_km / nullif(moving_seconds, 0) * 3600 AS moving_speed
FROM (SELECT DISTINCT trip FROM track_points)
LEFT JOIN kinds USING (trip)
GROUP BY trip
