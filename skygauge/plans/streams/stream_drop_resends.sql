SELECT DISTINCT city, metric, ts_utc, value FROM plausible
