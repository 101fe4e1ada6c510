SELECT city, metric,
       count(*) FILTER (ts_utc IS NULL) AS no_time,
       count(ts_utc) FILTER (value IS NULL) AS no_value,
       count(ts_utc) FILTER (NOT isfinite(value)) AS not_finite,
       count(ts_utc) FILTER (isfinite(value) AND value < low) AS too_low,
       count(ts_utc) FILTER (isfinite(value) AND value > high) AS too_high,
       count(ts_utc) FILTER (isfinite(value) AND value BETWEEN low AND high) AS accepted
FROM readings JOIN limits USING (metric) GROUP BY ALL
