SELECT city, year(day)::INT AS year FROM delivered_sky_days WHERE clear >= 14 GROUP BY ALL
HAVING least(count_if(month(day) = 3), count_if(month(day) = 4), count_if(month(day) = 5)) >= 15
