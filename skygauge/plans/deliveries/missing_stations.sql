SELECT unnest(['temperature', 'humidity', 'pressure', 'weather_description']) AS metric, city
FROM stations
EXCEPT SELECT metric, city FROM header_columns
