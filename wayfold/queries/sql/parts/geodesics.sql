-- The rows of `pairs` with `km` from (lat1, lon1) to (lat2, lon2), by Vincenty's iteration on WGS-84.
WITH RECURSIVE solving AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2, 0 AS pass, 1::DOUBLE AS moved,
        radians(least(abs(lon2 - lon1), 360 - abs(lon2 - lon1))) AS east, east AS guess, NULL::DOUBLE AS km
    FROM pairs
    WHERE lat1 IS NOT NULL AND lat2 IS NOT NULL
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, pass + 1, abs(better - guess), east, better,
        6378.137 * (1 - f) * big_a * (sigma - big_b * sin_sigma * (middle + big_b / 4 * (
            cos_sigma * (2 * middle ^ 2 - 1)
            - big_b / 6 * middle * (4 * sin_sigma ^ 2 - 3) * (4 * middle ^ 2 - 3))))
    FROM (
        SELECT *,
            f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha)) AS c,
            if(cos2_alpha = 0, 0, cos_sigma - 2 * sin(u1) * sin(u2) / cos2_alpha) AS middle,
            east + (1 - c) * f * sin_alpha
                * (sigma + c * sin_sigma * (middle + c * cos_sigma * (2 * middle ^ 2 - 1))) AS better,
            cos2_alpha * (1 / (1 - f) ^ 2 - 1) AS w,
            1 + w / 16384 * (4096 + w * (-768 + w * (320 - 175 * w))) AS big_a,
            w / 1024 * (256 + w * (-128 + w * (74 - 47 * w))) AS big_b
        FROM (
            SELECT *,
                atan2(sin_sigma, cos_sigma) AS sigma,
                if(sin_sigma = 0, 0, cos(u1) * cos(u2) * sin(guess) / sin_sigma) AS sin_alpha,
                1 - sin_alpha ^ 2 AS cos2_alpha
            FROM (
                SELECT *,
                    sqrt((cos(u2) * sin(guess)) ^ 2
                        + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(guess)) ^ 2) AS sin_sigma,
                    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(guess) AS cos_sigma
                FROM (
                    SELECT *,
                        1 / 298.257223563::DOUBLE AS f,
                        atan((1 - f) * tan(radians(lat1))) AS u1,
                        atan((1 - f) * tan(radians(lat2))) AS u2
                    FROM solving
                    WHERE moved > 1e-14 * abs(guess) AND pass < 100
                )
            )
        )
    )
)
SELECT pairs.*, solved.km
FROM pairs
LEFT JOIN (SELECT lat1, lon1, lat2, lon2, arg_max(km, pass) AS km FROM solving GROUP BY ALL) AS solved
    USING (lat1, lon1, lat2, lon2)
