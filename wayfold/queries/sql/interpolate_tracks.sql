WITH timed AS (
    SELECT * FROM (${points})
    WHERE time IS NOT NULL
    QUALIFY step = max(step) OVER (PARTITION BY trip, segment, time)
), gaps AS (
    SELECT *, lead(timed) OVER (PARTITION BY trip, segment ORDER BY time) AS later FROM timed
), marks AS (
    SELECT *, unnest(generate_series(date_trunc('minute', time), later.time, INTERVAL 30 SECOND)) AS mark
    FROM gaps
    WHERE later.time <= time + INTERVAL 300 SECOND
), weighted AS (
    SELECT *, (epoch_us(mark) - epoch_us(time)) / (epoch_us(later.time) - epoch_us(time)) AS progress,
        (later.longitude - longitude + 540) % 360 - 180 AS east
    FROM marks
    WHERE mark > time AND mark < later.time
)
SELECT trip, segment, time, latitude, longitude, elevation, false AS interpolated
FROM timed
WHERE epoch_us(time) % 30000000 = 0
UNION ALL
SELECT trip, segment, mark, latitude + (later.latitude - latitude) * progress,
    (longitude + east * progress + 540) % 360 - 180,
    elevation + (later.elevation - elevation) * progress, true
FROM weighted
