WITH spots AS (${trip_endpoints})
SELECT * EXCLUDE (time_zone) FROM (${nearest_places})
