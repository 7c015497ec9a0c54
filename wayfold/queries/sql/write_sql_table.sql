SELECT * FROM (${trip_metrics})
