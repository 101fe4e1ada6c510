SELECT city, ts_utc, metric, value FROM numbers
