SELECT * EXCLUDE (seq) FROM (${points}) QUALIFY seq = max(seq) OVER (PARTITION BY trip)
