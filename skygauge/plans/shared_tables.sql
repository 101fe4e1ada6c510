-- Table expressions that the plain SQL statements share. Written for clarity, not for speed.
-- NaN is tested apart from ranges, which DuckDB may decide from Parquet statistics that omit it.
WITH RECURSIVE
limits(metric, low, high, digits) AS (
    VALUES ('temperature', 220, 330, 3), ('humidity', 0, 100, 3), ('pressure', 0, 1100, 4)
),
plausible AS (
    SELECT readings.* FROM readings JOIN limits USING (metric)
    WHERE ts_utc IS NOT NULL AND isfinite(value) AND value BETWEEN low AND high
),
temperatures AS (SELECT * FROM plausible WHERE metric = 'temperature'),
current_versions AS (
    SELECT * FROM plausible
    QUALIFY row_number() OVER (
        PARTITION BY city, metric, ts_utc ORDER BY received_at DESC, value DESC
    ) = 1
),
daily_temperatures AS (
    SELECT city, ts_utc::DATE AS day, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM temperatures GROUP BY ALL
),
sky_days AS (
    SELECT city, ts_utc::DATE AS day, count(*) AS observations,
           count(*) FILTER (description = 'sky is clear') AS clear
    FROM conditions WHERE ts_utc IS NOT NULL GROUP BY ALL
),

parsed_lines AS (
    SELECT *, string_split(line, ',') AS fields, contains(line, 'datetime') AS is_header,
           try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS lenient,
           CASE WHEN NOT is_header AND year(lenient) > 0
                 AND strftime(lenient, '%Y-%m-%d %H:%M:%S') = fields[1] THEN lenient END AS ts_utc
    FROM feed_lines
),
headers AS (
    SELECT file_id, network, metric, delivered_at, fields[2:] AS titles FROM parsed_lines
    WHERE is_header QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
),
header_columns AS (
    SELECT file_id, network, metric, delivered_at, generate_subscripts(titles, 1)::INT AS position,
           replace(trim(unnest(titles), ' '), '_', ' ') AS city
    FROM headers
),
cells AS (
    SELECT header_columns.*, line_no, ts_utc, fields[position + 1] AS cell
    FROM parsed_lines JOIN header_columns USING (file_id) WHERE ts_utc IS NOT NULL
),
sky_cells AS (
    SELECT city, ts_utc, nullif(cell, '') AS description FROM cells
    WHERE metric = 'weather_description'
),
graded_cells AS (
    SELECT *, trim(coalesce(cell, ''), ' ') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(text, '[0-9]+')
                THEN try_cast(text[:digits] || '.' || text[digits + 1:] AS DOUBLE) END AS restored,
           CASE WHEN text = '' THEN 'empty'
                WHEN number IS NULL THEN 'junk'
                WHEN number BETWEEN low AND high THEN 'valid'
                WHEN restored BETWEEN low AND high THEN 'repaired'
                ELSE 'rejected' END AS grade
    FROM cells JOIN limits USING (metric)
),
numbers AS (SELECT *, number AS value FROM graded_cells WHERE number IS NOT NULL),
cleaned_numbers AS (
    SELECT *, if(grade = 'valid', number, restored) AS value FROM graded_cells
    WHERE grade IN ('valid', 'repaired')
),
station_entries AS (
    SELECT file_id, line_no, if(fault IS NULL, name, NULL) AS city, if(fault IS NULL, y, NULL) AS lat,
           if(fault IS NULL, x, NULL) AS lon, fault,
           row_number() OVER (PARTITION BY name, fault ORDER BY file_id DESC, line_no DESC) = 1 AS is_last
    FROM (
        SELECT *, trim(split_part(line, ',', 1), ' ') AS name,
               try_cast(regexp_extract(split_part(line, ',', 2), '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE) AS y,
               try_cast(regexp_extract(split_part(line, ',', 3), '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE) AS x,
               CASE WHEN name = '' THEN 'bad_name'
                    WHEN abs(y) <= 90 AND abs(x) <= 180 THEN NULL ELSE 'bad_coordinate' END AS fault
        FROM station_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
    )
),

reports AS (
    SELECT DISTINCT *, isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AS placed,
           placed AND ts_utc IS NOT NULL AND isfinite(temperature)
               AND temperature BETWEEN 220 AND 330 AS usable
    FROM mobile_reports
),
station_countries AS (
    SELECT city, arg_min(country, (
               sin(radians(p.lat - s.lat) / 2) ^ 2
               + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - s.lon) / 2) ^ 2,
               place_id)) AS country
    FROM stations s, places p GROUP BY city
),
report_places AS (
    SELECT report_id, place_id, country, distance_km
    FROM (
        SELECT report_id, arg_min(place_id, haversine) AS place_id,
               2 * 6371 * asin(sqrt(least(min(haversine), 1))) AS distance_km
        FROM (
            SELECT report_id, place_id, sin(radians(p.lat - r.lat) / 2) ^ 2
                   + cos(radians(r.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - r.lon) / 2) ^ 2
                   AS haversine
            FROM reports r, (SELECT lat, lon, min(place_id) AS place_id FROM places GROUP BY ALL) p
            WHERE placed
        ) GROUP BY report_id
    ) JOIN places USING (place_id)
),
station_distances AS (
    SELECT a.city, b.city AS neighbour, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
           ))) AS distance_km
    FROM stations a, stations b WHERE a.city <> b.city
),
station_neighbours AS (
    SELECT *, row_number() OVER (
               PARTITION BY city ORDER BY round(distance_km, 7), neighbour
           )::INT AS position
    FROM station_distances
),
edges AS (
    SELECT polygon_id, tz, if(a.lat < b.lat, a, b) AS south, if(a.lat < b.lat, b, a) AS north
    FROM (
        SELECT polygon_id, tz, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT polygon_id, tz, unnest(rings) AS ring FROM zones)
    )
),
station_zones AS (
    SELECT city, arg_min(tz, polygon_id) AS tz
    FROM (
        SELECT city, polygon_id, tz FROM stations JOIN edges ON south.lat <= lat AND lat < north.lat
        WHERE south.lon + (lat - south.lat) * (north.lon - south.lon) / (north.lat - south.lat) > lon
        GROUP BY ALL HAVING count(*) % 2 = 1
    ) GROUP BY city
),
report_zones AS (
    SELECT report_id, min(polygon_id) AS polygon_id, arg_min(tz, polygon_id) AS tz,
           count(*)::INT AS matches
    FROM (
        SELECT report_id, polygon_id, tz FROM reports JOIN edges ON south.lat <= lat AND lat < north.lat
        WHERE south.lon + (lat - south.lat) * (north.lon - south.lon) / (north.lat - south.lat) > lon
          AND placed
        GROUP BY ALL HAVING count(*) % 2 = 1
    ) GROUP BY report_id
),

delivered_sky_days AS (
    SELECT city, ts_utc::DATE AS day, count(*) AS observations,
           count(*) FILTER (description = 'sky is clear') AS clear
    FROM sky_cells GROUP BY ALL
),
clear_springs AS (
    SELECT year, list(city ORDER BY city) AS cities
    FROM (
        SELECT city, year(day)::INT AS year FROM delivered_sky_days
        WHERE 4 * clear >= 3 * observations GROUP BY ALL
        HAVING least(count_if(month(day) = 3), count_if(month(day) = 4), count_if(month(day) = 5)) >= 15
    ) GROUP BY year
),
-- The reports exist for three origins: raw cells, cleaned cells and live readings.
measurements AS NOT MATERIALIZED (
    SELECT 'raw' AS origin, city, metric, ts_utc, value FROM numbers
    UNION ALL SELECT 'cleaned', city, metric, ts_utc, value FROM cleaned_numbers
    UNION ALL SELECT 'live', city, metric, ts_utc, value FROM plausible
),
country_months AS (
    SELECT origin, metric, country, year(ts_utc)::INT AS year, month(ts_utc)::INT AS month,
           count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS avg_value, stddev_samp(value) AS std_value
    FROM measurements JOIN station_countries USING (city) GROUP BY ALL
),
afternoons AS (
    SELECT *, timezone(tz, timezone('UTC', ts_utc)) AS ts_local
    FROM measurements JOIN station_zones USING (city)
    WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15
),
swings AS (
    SELECT *, abs(summer_mean - winter_mean) AS swing, row_number() OVER (
               PARTITION BY origin, country, year
               ORDER BY round(abs(summer_mean - winter_mean), 10) DESC, city
           )::INT AS rank
    FROM (
        SELECT origin, city, year(ts_local)::INT AS year, country,
               avg(value) FILTER (month(ts_local) BETWEEN 6 AND 9) AS summer_mean,
               avg(value) FILTER (month(ts_local) BETWEEN 1 AND 4) AS winter_mean
        FROM afternoons JOIN station_countries USING (city) GROUP BY ALL
    ) WHERE summer_mean IS NOT NULL AND winter_mean IS NOT NULL
),
swing_charts AS (
    SELECT origin, country, city,
           row_number() OVER (PARTITION BY origin, country ORDER BY later.rank)::INT AS rank,
           later.swing, earlier.rank AS prev_rank
    FROM swings later JOIN swings earlier USING (origin, country, city)
    WHERE later.year = 2017 AND earlier.year = 2016
),
report_documents AS (
    SELECT unnest(['raw', 'cleaned']) AS origin, 'query1' AS collection,
           printf('%04d', year) AS doc_id, cities
    FROM clear_springs
    UNION ALL BY NAME
    SELECT origin, 'query2' AS collection,
           printf('%s:%s %04d-%02d', metric, country, year, month) AS doc_id,
           min_value, max_value, avg_value, std_value
    FROM country_months
    UNION ALL BY NAME
    SELECT origin, 'query3' AS collection, country || ' ; ' || city AS doc_id, swing,
           prev_rank - 1 AS prev_position
    FROM swing_charts
)
