WITH spots AS (SELECT trip, time, latitude, longitude FROM (${trip_endpoints}) WHERE role = 'origin')
SELECT * FROM (${nearest_places})
