SELECT city, metric, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, count(*) AS readings,
       count(DISTINCT file_id) AS files, avg(value) AS avg_value
FROM numbers WHERE grade = 'valid' GROUP BY ALL
