SELECT trip, segment, step,
    last_value(COLUMNS(* EXCLUDE (trip, segment, step)) IGNORE NULLS)
        OVER (PARTITION BY trip ORDER BY segment, step) AS "\0"
FROM (${attach_addresses})
