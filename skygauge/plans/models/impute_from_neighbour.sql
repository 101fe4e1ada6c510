WITH donors AS (
    SELECT city, arg_min(neighbour, position) AS donor FROM station_neighbours
    WHERE neighbour IN (SELECT city FROM daily_temperatures) GROUP BY city
), offers AS (
    SELECT d.city, donor, theirs.day, theirs.mean AS given, own.mean
    FROM donors d
    JOIN daily_temperatures theirs ON theirs.city = donor
    LEFT JOIN daily_temperatures own ON own.city = d.city AND own.day = theirs.day
), fits AS (
    SELECT city, regr_slope(mean, given) AS slope, regr_intercept(mean, given) AS intercept
    FROM offers WHERE mean IS NOT NULL
    GROUP BY city HAVING count(*) >= 30 AND max(given) - min(given) > 1
), records AS (
    SELECT city, min(day) AS first_day, max(day) AS last_day FROM daily_temperatures GROUP BY city
)
SELECT city, day, donor, intercept + slope * given AS estimate
FROM offers JOIN fits USING (city) JOIN records USING (city)
WHERE mean IS NULL AND day > first_day AND day < last_day
