WITH hours AS (
    SELECT city, metric, date_trunc('hour', ts_utc) AS hour_start, avg(value) AS value
    FROM plausible GROUP BY ALL
), spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS steps,
           lead(value) OVER in_order AS next_value
    FROM hours WINDOW in_order AS (PARTITION BY city, metric ORDER BY hour_start)
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT city, metric, hour_start + to_hours(step), value + (next_value - value) * step / steps, true
FROM spans, range(1, 6) missing(step) WHERE steps <= 6 AND step < steps
