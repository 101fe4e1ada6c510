SELECT city, ts_utc, metric, value, received_at
FROM readings ANTI JOIN numbers USING (city, metric, ts_utc)
WHERE ts_utc IS NOT NULL AND isfinite(value)
