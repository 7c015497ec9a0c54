-- Distinct points, numbered along their trip.
SELECT *, row_number() OVER (PARTITION BY trip ORDER BY segment, step) AS seq
FROM (SELECT DISTINCT * FROM track_points)
