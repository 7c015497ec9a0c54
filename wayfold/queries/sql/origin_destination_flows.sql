SELECT origin_city, origin_suburb, destination_city, destination_suburb, count(*) AS trips,
    avg(distance) AS mean_km, median(elapsed_time::DOUBLE) AS median_minutes
FROM (${trip_suburbs})
JOIN (${trip_metrics}) USING (trip)
GROUP BY ALL
