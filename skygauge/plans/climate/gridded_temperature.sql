WITH means AS (
    SELECT city, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, avg(value) AS mean
    FROM temperatures GROUP BY ALL
), nearby AS (
    SELECT city, y::INT AS lat_cell, x::INT AS lon_cell, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(y + 0.5 - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(y + 0.5)) * sin(radians(x + 0.5 - lon) / 2) ^ 2
           ))) AS km, 1 / greatest(km, 1) ^ 2 AS weight
    FROM stations, range(-90, 90) latitudes(y), range(-180, 180) longitudes(x)
    WHERE km <= 150
)
SELECT lat_cell, lon_cell, year, month, count(*) AS stations,
       sum(weight * mean) / sum(weight) AS temperature
FROM nearby JOIN means USING (city) GROUP BY ALL
