WITH chosen AS (
    SELECT *, 0 AS segment, row_number() OVER (PARTITION BY trip ORDER BY time, latitude, longitude) AS seq
    FROM (${stream_clean_fixes})
)
SELECT trip, count(*) AS fixes, min(time) AS start_time, max(time) AS end_time,
    round_even((epoch_us(end_time) - epoch_us(start_time)) / 6e7, 0)::BIGINT AS elapsed_time,
    coalesce(sum(km), 0) AS distance,
    CASE WHEN elapsed_time > 0 THEN distance / (elapsed_time / 60) WHEN distance > 0 THEN 0 END
        AS average_speed
FROM (${legs})
GROUP BY trip
