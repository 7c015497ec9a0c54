WITH ends AS (SELECT * FROM (${geocode_from_replies}))
SELECT trips.* REPLACE (
    coalesce(o.country, d.country) AS origin_country, d.country AS destination_country,
    coalesce(o.state, d.state) AS origin_state, d.state AS destination_state,
    coalesce(o.city, d.city) AS origin_city, d.city AS destination_city,
    coalesce(o.suburb, d.suburb) AS origin_suburb, d.suburb AS destination_suburb,
    coalesce(o.neighbourhood, d.neighbourhood) AS origin_neighbourhood, d.neighbourhood AS destination_neighbourhood,
    coalesce(o.postcode, d.postcode) AS origin_postcode, d.postcode AS destination_postcode
)
FROM (${trip_table}) AS trips
JOIN ends AS o ON o.trip = trips.trip AND o.role = 'origin'
JOIN ends AS d ON d.trip = trips.trip AND d.role = 'destination'
