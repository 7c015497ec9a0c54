WITH gaps AS (
    SELECT *, (epoch_us(time) - epoch_us(lag(time IGNORE NULLS) OVER along)) / 1e6 AS gap
    FROM (SELECT *, count(*) AS copies FROM track_points GROUP BY ALL)
    WINDOW along AS (PARTITION BY trip ORDER BY segment, step)
)
SELECT trip, count(*) AS points, sum(copies - 1)::BIGINT AS repeated_rows,
    count(DISTINCT segment) AS segments, count(*) - count(time) AS null_times,
    count(*) - count(elevation) AS null_elevations,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_positions,
    count(*) FILTER (gap = 0) AS equal_times, count(*) FILTER (gap < 0) AS backward_times,
    max(gap) AS longest_gap_seconds
FROM gaps
GROUP BY trip
