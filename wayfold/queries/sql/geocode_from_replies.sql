SELECT trip, role, latitude, longitude, reply_id, country, state, city, suburb, neighbourhood, postcode
FROM (${trip_endpoints})
LEFT JOIN (SELECT * FROM (${located_replies}) WHERE status = 'ok') USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY trip, role ORDER BY fetched_at DESC, reply_id DESC) = 1
