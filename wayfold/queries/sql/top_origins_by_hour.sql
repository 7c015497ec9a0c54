WITH counts AS (
    SELECT city, hour(time) AS hour, neighbourhood, count(*) AS trips
    FROM (${origins})
    WHERE time IS NOT NULL AND city IS NOT NULL AND neighbourhood IS NOT NULL
    GROUP BY ALL
)
SELECT city, hour, row_number() OVER (PARTITION BY city, hour ORDER BY trips DESC, neighbourhood) AS position,
    neighbourhood, trips
FROM counts
QUALIFY position <= 3
