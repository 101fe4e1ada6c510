WITH seats AS (
    SELECT *, ((row_number() OVER (PARTITION BY country ORDER BY city) - 1) // 50 + 1)::INT AS sheet
    FROM station_countries
), highs AS (
    SELECT metric, city, date_trunc('hour', ts_utc) AS hour,
           max(value)::VARCHAR::DECIMAL(10, 2)::VARCHAR AS cell
    FROM plausible GROUP BY ALL
), hours AS (
    SELECT DISTINCT metric, country, sheet, hour FROM highs JOIN seats USING (city)
)
SELECT metric, country, sheet, 0::BIGINT AS line_no,
       'datetime,' || string_agg(replace(city, ' ', '_'), ',' ORDER BY city) AS line
FROM (SELECT DISTINCT metric, country, sheet FROM hours) JOIN seats USING (country, sheet)
GROUP BY metric, country, sheet
UNION ALL
SELECT metric, country, sheet, row_number() OVER (PARTITION BY metric, country, sheet ORDER BY hour),
       strftime(hour, '%Y-%m-%d %H:%M:%S,') || string_agg(coalesce(cell, ''), ',' ORDER BY city)
FROM hours JOIN seats USING (country, sheet) LEFT JOIN highs USING (metric, city, hour)
GROUP BY metric, country, sheet, hour
