SELECT latitude, longitude, count(DISTINCT trip) AS trips, count(DISTINCT reply_id) AS failed_replies
FROM (${trip_endpoints})
LEFT JOIN (${located_replies}) USING (latitude, longitude)
GROUP BY latitude, longitude
HAVING count(*) FILTER (status = 'ok') = 0
