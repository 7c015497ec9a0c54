WITH chosen AS (SELECT * FROM (${points}) WHERE time IS NOT NULL)
SELECT * FROM (${legs})
