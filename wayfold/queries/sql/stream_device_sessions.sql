WITH gaps AS (
    SELECT *, time > lag(time) OVER (PARTITION BY device_id ORDER BY time) + INTERVAL 30 MINUTE AS after_gap
    FROM (${stream_clean_fixes})
), sessions AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_id ORDER BY time) AS number FROM gaps
)
SELECT device_id, min(time) AS start_time, max(time) AS end_time, count(*) AS fixes,
    count(DISTINCT trip) AS trips
FROM sessions
GROUP BY device_id, number
