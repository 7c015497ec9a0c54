SELECT *, try_cast(split_part(lat_lon, ', ', 1) AS DOUBLE) AS latitude,
    try_cast(split_part(lat_lon, ', ', 2) AS DOUBLE) AS longitude
FROM geocoder_replies
JOIN (${parse_geocoder_replies}) USING (reply_id)
WHERE regexp_full_match(lat_lon, '[-+.\deE]+, [-+.\deE]+')
