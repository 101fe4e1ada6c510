SELECT metric, country, year, month, len(sorted) AS readings,
       sorted[(5 * len(sorted) + 99) // 100] AS p05,
       sorted[(50 * len(sorted) + 99) // 100] AS p50,
       sorted[(95 * len(sorted) + 99) // 100] AS p95
FROM (
    SELECT metric, country, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month,
           list(value ORDER BY value) AS sorted
    FROM plausible JOIN station_countries USING (city) GROUP BY ALL
)
