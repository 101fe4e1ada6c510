SELECT city, ts_local::DATE AS local_day, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value,
       first(ts_local ORDER BY value DESC, ts_utc) AS max_at
FROM (
    SELECT *, timezone(tz, timezone('UTC', ts_utc)) AS ts_local
    FROM temperatures JOIN station_zones USING (city)
) GROUP BY ALL
