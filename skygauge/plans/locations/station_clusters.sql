WITH RECURSIVE reach(city, other) AS (
    SELECT city, city FROM stations
    UNION
    SELECT reach.city, link.neighbour FROM reach JOIN station_distances link ON link.city = other
    WHERE distance_km <= 50
)
SELECT city, min(other) AS cluster, count(*) AS cluster_size FROM reach GROUP BY city
