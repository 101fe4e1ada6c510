SELECT DISTINCT city, ts_utc, value AS temperature, description
FROM temperatures t JOIN conditions c USING (city, ts_utc)
WHERE description <> ''
  AND c.received_at BETWEEN t.received_at - INTERVAL 24 HOUR AND t.received_at + INTERVAL 24 HOUR
