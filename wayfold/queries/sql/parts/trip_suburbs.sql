SELECT trip,
    max(city) FILTER (role = 'origin') AS origin_city,
    max(suburb) FILTER (role = 'origin') AS origin_suburb,
    max(city) FILTER (role = 'destination') AS destination_city,
    max(suburb) FILTER (role = 'destination') AS destination_suburb
FROM (${geocode_endpoints})
GROUP BY trip
