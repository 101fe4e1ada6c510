WITH merged AS (
    SELECT city, coalesce(a.lat, s.lat) AS lat, coalesce(a.lon, s.lon) AS lon,
           CASE WHEN s.lat IS NULL THEN 'inserted'
                WHEN a.lat <> s.lat OR a.lon <> s.lon THEN 'moved' ELSE 'unchanged' END AS change
    FROM stations s
    FULL JOIN (SELECT * FROM station_entries WHERE fault IS NULL AND is_last) a USING (city)
), countries AS (
    SELECT city, arg_min(country, (
               sin(radians(p.lat - s.lat) / 2) ^ 2
               + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - s.lon) / 2) ^ 2,
               place_id)) AS country
    FROM merged s, places p GROUP BY city
), polygons AS (
    SELECT city, polygon_id, tz FROM merged JOIN edges ON south.lat <= lat AND lat < north.lat
    WHERE south.lon + (lat - south.lat) * (north.lon - south.lon) / (north.lat - south.lat) > lon
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT city, lat, lon, country, arg_min(tz, polygon_id) AS tz, change
FROM merged LEFT JOIN countries USING (city) LEFT JOIN polygons USING (city)
GROUP BY ALL
