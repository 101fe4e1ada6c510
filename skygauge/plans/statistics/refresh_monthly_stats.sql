SELECT metric, country, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, stddev_samp(value) AS std_value,
       CASE WHEN min(received_at) >= '2017-07-15' THEN 'inserted'
            WHEN max(received_at) < '2017-07-15' THEN 'kept' ELSE 'updated' END AS action
FROM plausible JOIN station_countries USING (city) GROUP BY ALL
