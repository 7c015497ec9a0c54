WITH days AS (
    SELECT *, unnest(generate_series(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS midnight
    FROM (${trip_ends})
    WHERE end_time > start_time
), active AS (
    SELECT midnight, greatest(start_time, midnight) AS since, end_time FROM days WHERE end_time > midnight
), moments AS (
    SELECT m.midnight, m.since, count(*) AS active_trips,
        count(*) FILTER (active.since <= m.since AND m.since < active.end_time) AS under_way
    FROM (SELECT DISTINCT midnight, since FROM active) AS m
    JOIN active USING (midnight)
    GROUP BY ALL
)
SELECT midnight::DATE AS trip_date, active_trips, under_way AS peak_trips, since AS peak_at
FROM moments
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY under_way DESC, since) = 1
