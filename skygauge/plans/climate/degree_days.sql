SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (
    SELECT city, year(day)::INT AS year, month(day)::INT AS month, count(*)::INT AS days,
           sum(greatest(291.15 - (low + high) / 2, 0)) AS heating,
           sum(greatest((low + high) / 2 - 291.15, 0)) AS cooling
    FROM daily_temperatures GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY city, year ORDER BY month)
