WITH thresholds AS (
    SELECT city, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold
    FROM daily_temperatures GROUP BY city
), hot_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS run
    FROM daily_temperatures JOIN thresholds USING (city) WHERE high > threshold
)
SELECT city, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       max(high) AS peak, threshold
FROM hot_days GROUP BY city, run, threshold HAVING count(*) >= 3
