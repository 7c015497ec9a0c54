SELECT trip, elapsed_time FROM (${trip_metrics})
