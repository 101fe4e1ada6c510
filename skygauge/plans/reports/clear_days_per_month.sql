SELECT city, year(day)::INT AS year, month(day)::INT AS month,
       count(*) FILTER (4 * clear >= 3 * observations)::INT AS clear_days
FROM delivered_sky_days GROUP BY ALL
