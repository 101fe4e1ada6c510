SELECT *, (by_share >= 15) = (by_hours >= 15) AS rules_agree
FROM (
    SELECT city, year(day)::INT AS year, month(day)::INT AS month, count(*)::INT AS days,
           count(*) FILTER (4 * clear >= 3 * observations)::INT AS by_share,
           count(*) FILTER (clear >= 14)::INT AS by_hours,
           count(*) FILTER (4 * clear >= 3 * observations AND clear >= 14)::INT AS by_both
    FROM sky_days GROUP BY ALL
)
