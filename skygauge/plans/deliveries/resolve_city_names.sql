WITH unlisted AS (
    SELECT city, count(*) AS occurrences
    FROM (
        SELECT city FROM readings
        UNION ALL SELECT city FROM conditions
        UNION ALL SELECT city FROM header_columns
    ) ANTI JOIN stations USING (city)
    GROUP BY city
), folded AS (
    SELECT city, regexp_extract_all(trim(translate(
               city, '_ABCDEFGHIJKLMNOPQRSTUVWXYZ', ' abcdefghijklmnopqrstuvwxyz'
           ), ' '), '(?s).') AS letters
    FROM (SELECT city FROM unlisted UNION SELECT city FROM stations)
), distances AS (
    -- DuckDB counts edits in bytes, so each pair is first spelt with one byte for every character.
    SELECT a.city, b.city AS station, list_distinct(a.letters || b.letters) AS alphabet, levenshtein(
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a.letters], ''), ''),
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN b.letters], ''), '')
           )::INT AS distance
    FROM (FROM folded SEMI JOIN unlisted USING (city)) a, (FROM folded SEMI JOIN stations USING (city)) b
), closest AS (
    SELECT city, min(station) AS station, distance, count(*) AS candidates FROM distances
    WHERE distance <= 2 GROUP BY city, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY city)
)
SELECT city, occurrences, station, distance, coalesce(candidates, 0) AS candidates,
       CASE WHEN station IS NULL THEN 'unknown' WHEN candidates > 1 THEN 'ambiguous'
            WHEN distance = 0 THEN 'matched' ELSE 'suggested' END AS status
FROM unlisted LEFT JOIN closest USING (city)
