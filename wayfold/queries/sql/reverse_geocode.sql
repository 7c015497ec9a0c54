WITH spots AS (SELECT DISTINCT * FROM track_points)
SELECT * EXCLUDE (place_id, time_zone) FROM (${nearest_places})
