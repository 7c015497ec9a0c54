-- DuckDB reads the first of a repeated key and reformats numbers, so this holds only for replies without.
WITH bodies AS (
    SELECT reply_id, CASE WHEN json_valid(reply_json) THEN reply_json::JSON END AS body FROM geocoder_replies
), fields AS (
    SELECT reply_id, body, [
        CASE WHEN json_type(value) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN value ->> '$' END
        FOR value IN json_extract(body, [
            '/address/country', '/address/state', '/address/city', '/address/town',
            '/address/suburb', '/address/neighbourhood', '/address/postcode'
        ])
    ] AS texts
    FROM bodies
)
SELECT reply_id,
    CASE
        WHEN json_type(body, '/address') = 'OBJECT' THEN 'ok'
        WHEN json_type(body) = 'OBJECT' THEN 'no_address'
        ELSE 'unreadable'
    END AS status,
    texts[1] AS country, texts[2] AS state, coalesce(texts[3], texts[4]) AS city, texts[5] AS suburb,
    texts[6] AS neighbourhood, texts[7] AS postcode
FROM fields
