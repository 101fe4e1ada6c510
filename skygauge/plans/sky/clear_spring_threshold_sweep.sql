WITH months AS (
    SELECT city, year(day)::INT AS year, month(day), min_percent, min_days,
           count(*) FILTER (100 * clear >= min_percent * observations) AS clear_days
    FROM sky_days, unnest([50, 60, 75, 90]) p(min_percent), unnest([10, 15, 20, 25]) d(min_days)
    WHERE month(day) IN (3, 4, 5) GROUP BY ALL
), springs AS (
    SELECT city, year, min_percent, min_days, count(*) FILTER (clear_days >= min_days) AS passed
    FROM months GROUP BY ALL
)
SELECT year, min_percent, min_days, count(*) FILTER (passed = 3) AS cities FROM springs GROUP BY ALL
