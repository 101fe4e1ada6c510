WITH hours AS (
    SELECT DISTINCT city, metric, last_day(ts_utc) AS month_end, date_trunc('hour', ts_utc) AS hour
    FROM plausible
), expected AS (
    SELECT city, metric, month_end FROM stations, limits, (SELECT DISTINCT month_end FROM hours)
)
SELECT city, metric, year(month_end)::INT AS year, month(month_end)::INT AS month,
       count(hour)::INT AS hours_present, (24 * day(month_end))::INT AS hours_expected,
       hours_present / hours_expected AS completeness
FROM expected LEFT JOIN hours USING (city, metric, month_end)
GROUP BY city, metric, month_end
