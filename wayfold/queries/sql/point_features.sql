SELECT enriched.*, elapsed_time, distance, dayname(time) AS weekday, hour(time) AS hour, average_speed
FROM (${attach_addresses}) AS enriched
JOIN (${trip_metrics}) USING (trip)
