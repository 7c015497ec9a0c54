SELECT * FROM (${attach_addresses})
