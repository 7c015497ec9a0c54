SELECT trip, average_speed FROM (${trip_metrics})
