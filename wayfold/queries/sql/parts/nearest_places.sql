-- The rows of `spots`, each with the nearest place within half a kilometre.
WITH distances AS (
    SELECT s.latitude, s.longitude, p.place_id,
        2 * 6371.0088 * asin(least(1, sqrt(sin(radians(p.latitude - s.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(p.latitude))
                * sin(radians(p.longitude - s.longitude) / 2) ^ 2))) AS km
    FROM (SELECT DISTINCT latitude, longitude FROM spots) AS s
    JOIN places AS p ON p.latitude BETWEEN s.latitude - 0.005 AND s.latitude + 0.005
    WHERE p.longitude IS NOT NULL
), nearest AS (
    SELECT latitude, longitude, first(place_id ORDER BY round(km, 9), place_id) AS place_id
    FROM distances
    WHERE km <= 0.5
    GROUP BY ALL
)
SELECT spots.*, nearest.place_id, country, state, coalesce(city, town) AS city, suburb, neighbourhood,
    postcode, time_zone
FROM spots
LEFT JOIN nearest USING (latitude, longitude)
LEFT JOIN places ON places.place_id = nearest.place_id
