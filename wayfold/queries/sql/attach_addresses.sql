WITH spots AS (SELECT * FROM (${first_row_per_trip}) UNION SELECT * FROM (${last_point}))
SELECT points.*, country, state, city, suburb, neighbourhood, postcode
FROM (SELECT DISTINCT * FROM track_points) AS points
LEFT JOIN (${nearest_places}) USING (trip, segment, step)
