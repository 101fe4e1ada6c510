SELECT city, metric, day, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS late_rows, min(value) FILTER (on_time) AS min_value,
       max(value) FILTER (on_time) AS max_value, avg(value) FILTER (on_time) AS avg_value
FROM (SELECT *, ts_utc::DATE AS day, received_at < day + INTERVAL 30 HOUR AS on_time FROM plausible)
GROUP BY ALL
