SELECT role, address_level, place, count(*) AS trips,
    count(*) / (SELECT count(DISTINCT trip) FROM track_points) AS share
FROM (${geocode_endpoints})
UNPIVOT INCLUDE NULLS (place FOR address_level IN (country, state, city, suburb, neighbourhood, postcode))
GROUP BY role, address_level, place
