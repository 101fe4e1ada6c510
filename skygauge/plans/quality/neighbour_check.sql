WITH hours AS (
    SELECT city, date_trunc('hour', ts_utc) AS hour, avg(value) AS mean FROM temperatures GROUP BY ALL
), compared AS (
    SELECT own.city, own.hour, own.mean - median(other.mean) AS difference
    FROM hours own
    JOIN station_neighbours USING (city)
    JOIN hours other ON other.city = neighbour AND other.hour = own.hour
    WHERE position <= 5 AND distance_km <= 100
    GROUP BY own.city, own.hour, own.mean HAVING count(*) >= 2
)
SELECT city, year(hour)::INT AS year, month(hour)::INT AS month, count(*)::INT AS hours,
       avg(difference) AS bias, avg(abs(difference)) AS mean_abs
FROM compared GROUP BY ALL
