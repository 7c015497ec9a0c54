WITH features AS (
    SELECT *, row_number() OVER (PARTITION BY trip ORDER BY segment, step) AS seq FROM (${point_features})
), ends AS (
    SELECT * EXCLUDE (segment, step, elapsed_time, distance, average_speed) FROM features
)
SELECT *
FROM (SELECT trip, step, elapsed_time, distance, average_speed FROM features WHERE seq = 1)
JOIN (
    SELECT trip,
        arg_min(COLUMNS(* EXCLUDE (trip, seq)), seq) AS "origin_\0",
        last(COLUMNS(* EXCLUDE (trip, seq)) ORDER BY seq) AS "destination_\0"
    FROM ends
    GROUP BY trip
) USING (trip)
