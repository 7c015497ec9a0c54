WITH spots AS (${points}), entries AS (
    SELECT *, seq > 1 AND city IS DISTINCT FROM lag(city) OVER (PARTITION BY trip ORDER BY seq) AS enters
    FROM (${nearest_places})
)
SELECT trip, visit, city, count(*) AS points, arg_min(time, seq) AS entered_at, arg_max(time, seq) AS left_at
FROM (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY trip ORDER BY seq) AS visit FROM entries)
GROUP BY ALL
