WITH localised AS (
    SELECT *, timezone(tz, timezone('UTC', ts_utc)) AS ts_local
    FROM plausible JOIN station_zones USING (city)
), means AS (
    SELECT metric, city, month(ts_local)::INT AS month, hour(ts_local)::INT AS local_hour,
           avg(value) AS mean
    FROM localised GROUP BY ALL
)
SELECT metric, country, month, local_hour, count(*) AS cities, avg(mean) AS avg_value
FROM means JOIN station_countries USING (city) GROUP BY ALL
