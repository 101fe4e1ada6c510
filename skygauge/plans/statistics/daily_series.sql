SELECT city, metric, ts_utc::DATE AS day, country, list(value ORDER BY ts_utc, value) AS series,
       min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM readings JOIN station_countries USING (city)
WHERE ts_utc IS NOT NULL AND isfinite(value) GROUP BY ALL
