SELECT trip, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, trip) AS position
FROM track_points
GROUP BY trip
