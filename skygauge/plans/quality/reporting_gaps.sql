SELECT city, metric, lag(ts_utc) OVER (PARTITION BY city, metric ORDER BY ts_utc) AS gap_start,
       ts_utc AS gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds
FROM plausible
QUALIFY gap_end > gap_start + INTERVAL 24 HOUR
