SELECT * FROM (${timed_fixes})
WHERE time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
