SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x, hour(time) AS hour,
    count(*) AS legs, count(DISTINCT trip) AS trips, sum(km) / sum(seconds) * 3600 AS speed,
    sum(sum(km)) OVER cell / sum(sum(seconds)) OVER cell * 3600 AS all_day_speed,
    speed / nullif(all_day_speed, 0) AS speed_ratio
FROM (${all_legs})
WHERE in_segment AND seconds > 0 AND seconds <= 300
GROUP BY cell_y, cell_x, hour
WINDOW cell AS (PARTITION BY cell_y, cell_x)
