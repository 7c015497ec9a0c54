SELECT reply_id, lat_lon, city
FROM geocoder_replies
JOIN (${parse_geocoder_replies}) USING (reply_id)
WHERE status = 'ok'
