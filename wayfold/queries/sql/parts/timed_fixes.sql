-- Every row of the live feed with its clock time and zone.
SELECT * EXCLUDE (parts), try_cast(parts.clock[:26] AS TIMESTAMP) AS time, parts.zone AS zone
FROM (
    SELECT *, regexp_extract(
        trim(time_text, ' '),
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)(Z|[+-]\d\d:\d\d)?$',
        ['clock', 'zone']
    ) AS parts
    FROM live_fixes
)
