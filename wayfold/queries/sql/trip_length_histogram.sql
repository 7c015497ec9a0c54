SELECT least(floor(distance), 50)::BIGINT AS km_from,
    CASE WHEN elapsed_time >= 0 THEN least(elapsed_time // 5 * 5, 180) END AS minutes_from,
    count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM (${trip_metrics})
GROUP BY 1, 2
