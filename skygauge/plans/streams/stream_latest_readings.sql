SELECT city, metric, ts_utc, value, received_at FROM current_versions
QUALIFY ts_utc = max(ts_utc) OVER (PARTITION BY city, metric)
