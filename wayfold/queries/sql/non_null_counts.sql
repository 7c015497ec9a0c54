SELECT city, count(COLUMNS(* EXCLUDE (city))) AS "\0_count"
FROM (${attach_addresses})
WHERE city IS NOT NULL
GROUP BY city
