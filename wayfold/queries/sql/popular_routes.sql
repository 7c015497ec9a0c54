WITH entries AS (
    SELECT trip, seq, floor(latitude * 100)::BIGINT || ':' || floor(longitude * 100)::BIGINT AS cell
    FROM (${points})
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY trip ORDER BY seq)
)
SELECT route, cells, count(*) AS trips, min(trip) AS first_trip
FROM (SELECT trip, string_agg(cell, '>' ORDER BY seq) AS route, count(*) AS cells FROM entries GROUP BY trip)
WHERE cells >= 3
GROUP BY route, cells
HAVING trips >= 2
