WITH passing AS (
    SELECT report_id, ts_utc, temperature, city, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(s.lat - r.lat) / 2) ^ 2
               + cos(radians(r.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - r.lon) / 2) ^ 2
           ))) AS distance_km
    FROM (SELECT * FROM reports WHERE usable) r, stations s
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY round(distance_km, 7), city) = 1
)
SELECT report_id, city, distance_km, t.ts_utc AS station_ts, value AS station_value,
       temperature AS mobile_value
FROM passing p JOIN temperatures t USING (city)
WHERE distance_km <= 25 AND abs(epoch_us(t.ts_utc) - epoch_us(p.ts_utc)) <= 3600e6
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY abs(epoch_us(t.ts_utc) - epoch_us(p.ts_utc)), t.ts_utc, received_at DESC, value DESC
) = 1
