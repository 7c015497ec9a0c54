WITH totals AS (
    SELECT trip, count(*) AS points, coalesce(sum(km), 0) AS distance FROM (${all_legs}) GROUP BY trip
)
SELECT trip, points, start_time, end_time,
    round_even((epoch_us(end_time) - epoch_us(start_time)) / 6e7, 0)::BIGINT AS elapsed_time,
    distance,
    CASE
        WHEN elapsed_time <> 0 THEN distance / (elapsed_time / 60)
        WHEN elapsed_time = 0 AND distance > 0 THEN 0
    END AS average_speed
FROM totals
JOIN (${trip_ends}) USING (trip)
