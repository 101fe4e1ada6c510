SELECT city, lat, lon, country, tz
FROM stations LEFT JOIN station_countries USING (city) LEFT JOIN station_zones USING (city)
