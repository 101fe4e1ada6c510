SELECT city, metric, ts_utc, value, tz, timezone(tz, timezone('UTC', ts_utc)) AS ts_local
FROM readings JOIN stations USING (city) LEFT JOIN station_zones USING (city)
WHERE ts_utc IS NOT NULL AND isfinite(value)
