SELECT city, year(ts_utc)::INT AS year, count(value) AS temperature_rows,
       avg(value) AS avg_temperature, count(*) - count(value) AS sky_rows,
       count(*) FILTER (description = 'sky is clear') AS clear_rows
FROM (FROM temperatures UNION ALL BY NAME FROM conditions) SEMI JOIN stations USING (city)
WHERE ts_utc IS NOT NULL GROUP BY ALL
