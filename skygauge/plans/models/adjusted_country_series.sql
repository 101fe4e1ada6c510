WITH RECURSIVE means AS (
    SELECT country, city, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, avg(value) AS mean
    FROM temperatures JOIN station_countries USING (city) GROUP BY ALL
), passes AS (
    SELECT *, 1 AS pass, avg(mean) OVER (PARTITION BY country, year, month) AS level FROM means
    UNION ALL
    SELECT country, city, year, month, mean, pass + 1,
           avg(mean - city_offset) OVER (PARTITION BY country, year, month)
    FROM (
        SELECT *, avg(mean - level) OVER (PARTITION BY city) AS city_offset
        FROM passes WHERE pass < 20
    )
)
SELECT country, year, month, count(*) FILTER (pass = 1) AS cities,
       arg_min(level, pass) AS raw_value, arg_max(level, pass) AS adjusted_value
FROM passes GROUP BY ALL
