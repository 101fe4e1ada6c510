SELECT country, count(*) AS stations, count(*) - count(tz) AS unzoned,
       list_sort(list_distinct(list(tz))) AS time_zones
FROM station_countries LEFT JOIN station_zones USING (city)
GROUP BY country
