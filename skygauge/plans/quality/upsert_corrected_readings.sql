SELECT city, metric, ts_utc, value, received_at, corrected
FROM current_versions
JOIN (SELECT city, metric, ts_utc, count(DISTINCT value) > 1 AS corrected FROM plausible GROUP BY ALL)
    USING (city, metric, ts_utc)
