WITH timed AS (
    SELECT *, count(*) OVER (PARTITION BY trip) AS points FROM (${points}) WHERE time IS NOT NULL
), sides AS (
    SELECT a.trip, b.trip AS other, a.points, count(DISTINCT a.seq) AS matched
    FROM timed AS a
    JOIN timed AS b ON b.time BETWEEN a.time - INTERVAL 15 SECOND AND a.time + INTERVAL 15 SECOND
    WHERE a.trip <> b.trip
        AND 2 * 6371.0088 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 0.1
    GROUP BY ALL
    HAVING matched >= 5 AND 2 * matched >= a.points
)
SELECT a.trip AS trip_a, b.trip AS trip_b, a.matched AS matched_a, a.points AS points_a,
    b.matched AS matched_b, b.points AS points_b
FROM sides AS a
JOIN sides AS b ON a.other = b.trip AND b.other = a.trip AND a.trip < b.trip
