SELECT trip, epoch_us(end_time) - epoch_us(start_time) AS elapsed_micros FROM (${trip_ends})
