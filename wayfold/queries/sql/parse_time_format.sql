WITH shaped AS (
    SELECT DISTINCT fix_id, time_text,
        CASE WHEN regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6}\+00:00)?'
        ) THEN try_cast(split_part(time_text, '+', 1) AS TIMESTAMP) END AS time
    FROM live_fixes
)
SELECT fix_id,
    CASE WHEN time IS NOT NULL THEN if(length(time_text) = 19, 'plain', 'fraction_utc') END AS time_format,
    time
FROM shaped
