WITH changes AS (
    SELECT trip, elevation,
        elevation - coalesce(lag(elevation IGNORE NULLS) OVER along, elevation) AS rise
    FROM (${points})
    WINDOW along AS (PARTITION BY trip ORDER BY seq)
)
SELECT trip, sum(abs(rise) + rise) / 2 AS ascent_m, sum(abs(rise) - rise) / 2 AS descent_m,
    min(elevation) AS lowest_m, max(elevation) AS highest_m
FROM changes
GROUP BY trip
