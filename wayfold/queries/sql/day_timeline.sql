SELECT row_number() OVER (ORDER BY time, resampled, trip, latitude, longitude, elevation NULLS LAST)
        AS position,
    time, resampled, trip, latitude, longitude, elevation
FROM (${union_keep_last})
WHERE time::DATE = DATE '2023-03-03'
