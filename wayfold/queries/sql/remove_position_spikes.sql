WITH located AS (
    SELECT *, row_number() OVER (PARTITION BY trip ORDER BY seq) AS number
    FROM (${points})
    WHERE latitude <> 0 OR longitude <> 0
), pairs AS (
    SELECT a.trip, a.number, hop,
        a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM (SELECT *, unnest([1, 2]) AS hop FROM located) AS a
    JOIN located AS b ON a.trip = b.trip AND b.number = a.number + hop
), hops AS (${geodesics}), spikes AS (
    SELECT outbound.trip, outbound.number
    FROM hops AS inbound
    JOIN hops AS direct USING (trip, number)
    JOIN hops AS outbound ON outbound.trip = inbound.trip AND outbound.number = inbound.number + 1
    WHERE inbound.hop = 1 AND outbound.hop = 1 AND direct.hop = 2
        AND least(inbound.km, outbound.km) > greatest(1, 2 * direct.km)
), chosen AS (
    SELECT * FROM located ANTI JOIN spikes USING (trip, number)
), cleaned AS (
    SELECT trip, count(*) AS kept_points, sum(km) AS clean_km FROM (${legs}) GROUP BY trip
), raw AS (
    SELECT trip, count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_points, sum(km) AS raw_km
    FROM (${all_legs})
    GROUP BY trip
)
SELECT trip, zero_points, coalesce(spike_points, 0) AS spike_points, coalesce(kept_points, 0) AS kept_points,
    coalesce(raw_km, 0) AS raw_km, coalesce(clean_km, 0) AS clean_km
FROM raw
LEFT JOIN cleaned USING (trip)
LEFT JOIN (SELECT trip, count(*) AS spike_points FROM spikes GROUP BY trip) USING (trip)
