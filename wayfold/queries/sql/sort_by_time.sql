SELECT row_number() OVER (ORDER BY time NULLS LAST, trip, segment, step) AS position, *
FROM (SELECT DISTINCT * FROM track_points)
