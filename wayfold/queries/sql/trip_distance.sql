SELECT trip, distance FROM (${trip_metrics})
