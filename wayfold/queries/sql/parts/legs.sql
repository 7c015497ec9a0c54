-- The rows of `chosen`, ordered by `seq`, each with the leg from the one before.
WITH pairs AS (
    SELECT *, latitude AS lat2, longitude AS lon2,
        lag(latitude) OVER along AS lat1, lag(longitude) OVER along AS lon1,
        lag(time) OVER along AS previous_time, lag(elevation) OVER along AS previous_elevation,
        coalesce(lag(segment) OVER along = segment, false) AS in_segment,
        (epoch_us(time) - epoch_us(lag(time) OVER along)) / 1e6 AS seconds
    FROM chosen
    WINDOW along AS (PARTITION BY trip ORDER BY seq)
)
SELECT * FROM (${geodesics})
