SELECT trip, segment, step, time AS archive_time, latitude AS archive_latitude,
    longitude AS archive_longitude, 'archive' AS source
FROM track_points
