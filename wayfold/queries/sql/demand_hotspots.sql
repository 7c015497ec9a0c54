WITH RECURSIVE dense AS (
    SELECT floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x,
        count(*) AS endpoints
    FROM (${trip_endpoints})
    GROUP BY cell_y, cell_x
    QUALIFY endpoints >= greatest(3, 2 * avg(count(*)) OVER ())
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS source FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, source
    FROM reached
    JOIN dense ON abs(dense.cell_y - reached.cell_y) <= 1 AND abs(dense.cell_x - reached.cell_x) <= 1
)
SELECT dense.*, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x, count(*) OVER together AS hotspot_cells,
    (sum(endpoints) OVER together)::BIGINT AS hotspot_endpoints
FROM dense
JOIN (SELECT cell_y, cell_x, min(source) AS hotspot FROM reached GROUP BY ALL) USING (cell_y, cell_x)
WINDOW together AS (PARTITION BY hotspot)
