SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY value DESC, ts_utc, city))::INT AS position,
       city, ts_utc, value
FROM (SELECT DISTINCT metric, city, ts_utc, value FROM plausible)
QUALIFY position <= 20
