SELECT country, ts_utc::DATE AS day, count(*) AS reports, avg(temperature) AS avg_temperature
FROM reports JOIN report_places USING (report_id)
WHERE usable GROUP BY ALL
