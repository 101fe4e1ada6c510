SELECT city, day, mean AS avg_value, avg(mean) OVER same_month AS normal, mean - normal AS anomaly,
       CASE WHEN stddev_samp(mean) OVER same_month >= 1e-6
            THEN anomaly / stddev_samp(mean) OVER same_month END AS z_score
FROM daily_temperatures
WINDOW same_month AS (PARTITION BY city, month(day))
