WITH spots AS (
    SELECT * FROM (${accepted_fixes})
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time DESC, fix_id DESC) = 1
)
SELECT device_id, fix_id, trip, time, latitude, longitude, city, suburb FROM (${nearest_places})
