SELECT *, least(march_days, april_days, may_days) >= 15 AS qualifies
FROM (
    SELECT city, year(day)::INT AS year,
           count(*) FILTER (month(day) = 3 AND 4 * clear >= 3 * observations)::INT AS march_days,
           count(*) FILTER (month(day) = 4 AND 4 * clear >= 3 * observations)::INT AS april_days,
           count(*) FILTER (month(day) = 5 AND 4 * clear >= 3 * observations)::INT AS may_days
    FROM sky_days WHERE month(day) IN (3, 4, 5) GROUP BY ALL
)
