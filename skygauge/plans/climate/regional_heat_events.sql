WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY day, lat_cell, lon_cell) AS id
    FROM (
        SELECT day, floor(lat)::INT AS lat_cell, if(lon = 180, -180, floor(lon))::INT AS lon_cell,
               max(high) AS peak
        FROM daily_temperatures JOIN stations USING (city) WHERE high >= 305.15 GROUP BY ALL
    )
), touching AS (
    SELECT a.id, b.id AS other FROM hot a JOIN hot b ON b.day BETWEEN a.day - 1 AND a.day + 1
    WHERE abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 359)
), reach(seed, id) AS (
    SELECT id, id FROM touching GROUP BY id HAVING min(other) = id
    UNION
    SELECT seed, other FROM reach JOIN touching USING (id)
)
SELECT min(day) AS first_day, arg_min(lat_cell, id) AS lat_cell, arg_min(lon_cell, id) AS lon_cell,
       max(day) AS last_day, count(*) AS cell_days, count(DISTINCT (lat_cell, lon_cell)) AS cells,
       max(peak) AS peak
FROM hot JOIN (SELECT id, min(seed) AS event FROM reach GROUP BY id) USING (id)
GROUP BY event
