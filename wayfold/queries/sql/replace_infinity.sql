SELECT * REPLACE (
    if(latitude = 'inf', 0, latitude) AS latitude,
    if(longitude = 'inf', 0, longitude) AS longitude,
    if(elevation = 'inf', 0, elevation) AS elevation
)
FROM live_fixes
