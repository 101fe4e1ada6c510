WITH daytime AS (
    SELECT *, timezone(tz, timezone('UTC', ts_utc)) AS ts_local
    FROM conditions JOIN station_zones USING (city) WHERE hour(ts_local) BETWEEN 8 AND 17
), clear_days AS (
    SELECT city, ts_local::DATE AS day FROM daytime GROUP BY ALL
    HAVING 4 * count(*) FILTER (description = 'sky is clear') >= 3 * count(*)
), months AS (
    SELECT city, date_trunc('month', day)::DATE AS first_day, count(*) AS days
    FROM clear_days GROUP BY ALL HAVING count(*) >= 15
)
SELECT city, a.first_day AS season_start, sum(b.days)::INT AS clear_days
FROM months a JOIN months b USING (city)
WHERE date_diff('month', a.first_day, b.first_day) BETWEEN 0 AND 2
GROUP BY ALL HAVING count(*) = 3
