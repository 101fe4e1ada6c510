SELECT city, ts_utc, value, lag(value) OVER in_order AS prev_value,
       lead(value) OVER in_order AS next_value
FROM current_versions WHERE metric = 'temperature'
WINDOW in_order AS (PARTITION BY city ORDER BY ts_utc)
QUALIFY lag(ts_utc) OVER in_order >= ts_utc - INTERVAL 3 HOUR
    AND lead(ts_utc) OVER in_order <= ts_utc + INTERVAL 3 HOUR
    AND (value - greatest(prev_value, next_value) > 8 OR least(prev_value, next_value) - value > 8)
