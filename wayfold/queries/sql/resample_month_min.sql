WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH)))
        AS month_end
    FROM track_points
)
SELECT month_end, min(trip) AS trip, min(step) AS step, min(latitude) AS latitude,
    min(longitude) AS longitude, min(elevation) AS elevation
FROM months
LEFT JOIN track_points ON last_day(time) = month_end
GROUP BY month_end
