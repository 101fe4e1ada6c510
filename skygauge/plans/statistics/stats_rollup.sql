SELECT metric, area_level,
       CASE area_level WHEN 'city' THEN city WHEN 'country' THEN country ELSE 'world' END AS area,
       CASE grain WHEN 'month' THEN strftime(ts_utc, '%Y-%m')
                  WHEN 'year' THEN strftime(ts_utc, '%Y') ELSE 'all' END AS period,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, stddev_samp(value) AS std_value
FROM plausible JOIN station_countries USING (city),
     unnest(['city', 'country', 'world']) a(area_level), unnest(['month', 'year', 'all']) g(grain)
GROUP BY ALL
