SELECT time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(back) AS period_start,
    floor(latitude * 10)::BIGINT AS cell_y, floor(longitude * 10)::BIGINT AS cell_x,
    count(*) AS fixes, count(DISTINCT trip) AS trips
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM (${stream_clean_fixes}))
GROUP BY ALL
