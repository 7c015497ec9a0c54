WITH spots AS (
    SELECT * FROM (${stream_clean_fixes})
    QUALIFY row_number() OVER (PARTITION BY trip ORDER BY time, latitude, longitude) = 1
)
SELECT city, date_trunc('hour', time) AS hour_start, count(*) AS trips FROM (${nearest_places}) GROUP BY ALL
