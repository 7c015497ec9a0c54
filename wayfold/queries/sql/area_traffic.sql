WITH edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM boundaries
    WHERE len(ring) >= 3
        AND len(ring) = len([1 FOR vertex IN ring IF isfinite(vertex.latitude + vertex.longitude)])
), points AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY trip) AS is_last FROM (${points})
), inside AS (
    SELECT area_id, trip, seq, is_last
    FROM points
    JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE longitude
        < a.longitude + (b.longitude - a.longitude) * (latitude - a.latitude) / (b.latitude - a.latitude)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT area_id, area_kind, area_name, count(trip) AS points, count(DISTINCT trip) AS trips,
    count(*) FILTER (seq = 1) AS origins, count(*) FILTER (is_last) AS destinations
FROM boundaries
LEFT JOIN inside USING (area_id)
GROUP BY ALL
