WITH numbered AS (
    SELECT city, day, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS run
    FROM sky_days WHERE 4 * clear >= 3 * observations
)
SELECT city, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       (count(*) OVER (PARTITION BY city))::INT AS streaks
FROM numbered GROUP BY city, run
QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, min(day)) = 1
