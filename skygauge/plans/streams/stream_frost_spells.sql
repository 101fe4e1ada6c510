WITH freezing AS (
    SELECT *, ts_utc > lag(ts_utc) OVER (PARTITION BY city ORDER BY ts_utc) + INTERVAL 3 HOUR AS starts
    FROM temperatures WHERE value < 273.15
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city ORDER BY ts_utc) AS spell FROM freezing
)
SELECT city, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS readings,
       min(value) AS min_value
FROM numbered GROUP BY city, spell
