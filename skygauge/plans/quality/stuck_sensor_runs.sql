WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city, metric ORDER BY ts_utc)
              - row_number() OVER (PARTITION BY city, metric, value ORDER BY ts_utc) AS run
    FROM current_versions
)
SELECT city, metric, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS times, value
FROM numbered GROUP BY city, metric, value, run HAVING count(*) >= 6
