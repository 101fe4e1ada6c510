-- Going through text rounds the decimal that a double prints as, so 1.005 becomes 1.01.
SELECT metric, country, year, month,
       try_cast(min_value::VARCHAR AS DECIMAL(10, 2)) AS min_value,
       try_cast(max_value::VARCHAR AS DECIMAL(10, 2)) AS max_value,
       try_cast(round(avg_value, 9)::VARCHAR AS DECIMAL(10, 2)) AS avg_value,
       try_cast(round(std_value, 9)::VARCHAR AS DECIMAL(10, 2)) AS std_value
FROM country_months WHERE origin = 'raw'
