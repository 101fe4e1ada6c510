WITH pairs AS (
    SELECT a.city, 4 * a.clear >= 3 * a.observations AS was, 4 * b.clear >= 3 * b.observations AS became
    FROM sky_days a JOIN sky_days b ON a.city = b.city AND b.day = a.day + 1
)
SELECT city, from_clear, to_clear,
       count(*) FILTER (was = from_clear AND became = to_clear) AS pairs,
       avg((became = to_clear)::INT) FILTER (was = from_clear) AS probability
FROM pairs, unnest([false, true]) f(from_clear), unnest([false, true]) t(to_clear)
GROUP BY ALL
