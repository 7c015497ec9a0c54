WITH chosen AS (${points})
SELECT * FROM (${legs})
