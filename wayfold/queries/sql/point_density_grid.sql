SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x, count(*) AS points, count(DISTINCT trip) AS trips
FROM (SELECT *, unnest([10, 100, 1000])::BIGINT AS cells_per_degree FROM (${points}))
GROUP BY ALL
