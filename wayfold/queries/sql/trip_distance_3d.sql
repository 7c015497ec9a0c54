SELECT trip, coalesce(sum(km), 0) AS distance,
    coalesce(sum(sqrt(km ^ 2 + coalesce((elevation - previous_elevation) / 1000, 0) ^ 2)), 0) AS distance_3d
FROM (${all_legs})
GROUP BY trip
