SELECT lat_lon, reply_id, fetched_at, country, state, city, suburb, neighbourhood, postcode
FROM geocoder_replies
JOIN (${parse_geocoder_replies}) USING (reply_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY lat_lon ORDER BY fetched_at DESC, reply_id DESC) = 1
