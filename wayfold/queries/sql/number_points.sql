WITH usable AS (
    SELECT DISTINCT fix_id, trip, time, latitude, longitude, elevation
    FROM (${timed_fixes})
    WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), ordered AS (
    SELECT *, row_number() OVER along - 1 AS seq,
        coalesce(time > lag(time) OVER along + INTERVAL 300 SECOND, false) AS after_gap
    FROM usable
    WINDOW along AS (PARTITION BY trip ORDER BY time, fix_id)
), segmented AS (
    SELECT *, (sum(after_gap::INT) OVER (PARTITION BY trip ORDER BY seq))::BIGINT AS segment FROM ordered
)
SELECT fix_id, trip, segment, row_number() OVER (PARTITION BY trip, segment ORDER BY seq) - 1 AS step,
    seq, time, latitude, longitude, elevation
FROM segmented
