SELECT city, count(*) AS points, row_number() OVER (ORDER BY count(*) DESC, city) AS position
FROM (${attach_addresses})
WHERE city IS NOT NULL
GROUP BY city
