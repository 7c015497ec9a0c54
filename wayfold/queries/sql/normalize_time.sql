SELECT DISTINCT fix_id, time,
    CASE
        WHEN time IS NULL OR zone = '' THEN NULL
        WHEN zone = 'Z' THEN 0
        ELSE if(zone[1] = '-', -1, 1) * (zone[2:3]::BIGINT * 60 + zone[5:6]::BIGINT)
    END AS offset_minutes
FROM (${timed_fixes})
