SELECT DISTINCT ON (city, ts_utc) city, ts_utc, count(*) OVER last_day AS readings,
       min(value) OVER last_day AS min_value, max(value) OVER last_day AS max_value,
       avg(value) OVER last_day AS avg_value
FROM temperatures
WINDOW last_day AS (
    PARTITION BY city ORDER BY epoch_us(ts_utc) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
