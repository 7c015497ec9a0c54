SELECT DISTINCT device_id, trip, time, latitude, longitude, elevation FROM (${accepted_fixes})
