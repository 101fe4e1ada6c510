WITH measured AS (
    SELECT city, date_trunc('hour', ts_utc) AS hour_start,
           avg(value) FILTER (metric = 'temperature') AS temperature,
           avg(value) FILTER (metric = 'humidity') AS humidity,
           avg(value) FILTER (metric = 'pressure') AS pressure
    FROM plausible GROUP BY ALL
), counts AS (
    SELECT city, date_trunc('hour', ts_utc) AS hour_start, description, count(*) AS n
    FROM conditions WHERE ts_utc IS NOT NULL GROUP BY ALL
), skies AS (
    SELECT city, hour_start,
           first(description ORDER BY n DESC, description) FILTER (description <> '') AS description
    FROM counts GROUP BY ALL
)
SELECT * FROM measured FULL JOIN skies USING (city, hour_start)
