SELECT * EXCLUDE (seq) FROM (${points}) WHERE seq = 1
