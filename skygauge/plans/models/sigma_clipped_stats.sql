WITH RECURSIVE passes(city, metric, year, month, pass, remaining) AS (
    SELECT city, metric, year(ts_utc)::INT, month(ts_utc)::INT, 0, list(value)
    FROM plausible GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT city, metric, year, month, pass + 1,
           [value FOR value IN remaining IF abs(value - mean) <= allowed] AS inliers
    FROM (
        SELECT *, list_avg(remaining) AS mean,
               3 * coalesce(list_stddev_samp(remaining), 0) + 1e-9 AS allowed
        FROM passes
    ) WHERE greatest(list_max(remaining) - mean, mean - list_min(remaining)) > allowed
)
SELECT city, metric, year, month, min(len(remaining)) AS kept,
       max(len(remaining)) - min(len(remaining)) AS removed, max(pass) AS rounds,
       list_avg(arg_max(remaining, pass)) AS avg_value,
       list_stddev_samp(arg_max(remaining, pass)) AS std_value
FROM passes GROUP BY ALL
