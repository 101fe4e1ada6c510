WITH counts AS (
    SELECT country, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month,
           translate(trim(description, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS tidy,
           count(*) AS occurrences
    FROM conditions JOIN station_countries USING (city)
    WHERE ts_utc IS NOT NULL AND tidy <> '' GROUP BY ALL
)
SELECT country, year, month,
       (row_number() OVER (same_month ORDER BY occurrences DESC, tidy))::INT AS position,
       tidy AS description, occurrences, occurrences / sum(occurrences) OVER same_month AS share
FROM counts
WINDOW same_month AS (PARTITION BY country, year, month)
QUALIFY position <= 5
