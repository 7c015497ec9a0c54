WITH spells AS (
    SELECT *, in_segment AND seconds >= 0 AND km * 1000 <= 0.5 * seconds AS is_still,
        count(*) FILTER (NOT is_still) OVER (PARTITION BY trip ORDER BY seq) AS spell
    FROM (${timed_legs})
), spots AS (
    SELECT trip, segment, min(step) AS step, min(time) AS start_time, max(time) AS end_time,
        count(*) AS points, arg_min(latitude, seq) AS latitude, arg_min(longitude, seq) AS longitude
    FROM spells
    GROUP BY trip, segment, spell
    HAVING end_time >= start_time + INTERVAL 120 SECOND
)
SELECT trip, segment, step, start_time, end_time, points, latitude, longitude, city, suburb
FROM (${nearest_places})
