SELECT 'archive' AS source, * FROM track_points
UNION ALL BY NAME
SELECT 'live' AS source, trip, time, latitude, longitude, elevation, fix_id, device_id FROM (${timed_fixes})
