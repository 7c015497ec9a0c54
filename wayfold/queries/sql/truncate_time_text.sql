SELECT DISTINCT fix_id, regexp_extract(time_text, '^[^+.]*') AS cut_text,
    CASE WHEN regexp_full_match(
        trim(cut_text, ' '), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|-\d\d:\d\d)?'
    ) THEN try_cast(trim(cut_text, ' ')[:19] AS TIMESTAMP) END AS time
FROM live_fixes
