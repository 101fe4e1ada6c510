WITH means AS (
    SELECT metric, city, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, avg(value) AS mean
    FROM plausible GROUP BY ALL
)
SELECT metric, country, later.year, month, count(*) AS cities, avg(later.mean) AS avg_value,
       avg(earlier.mean) AS prev_value, avg(later.mean) - avg(earlier.mean) AS change
FROM means later JOIN means earlier USING (metric, city, month) JOIN station_countries USING (city)
WHERE earlier.year = later.year - 1 GROUP BY ALL
