WITH skies AS (
    SELECT * FROM conditions WHERE description <> '' AND ts_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, ts_utc ORDER BY received_at DESC, description) = 1
)
SELECT t.city, t.ts_utc, value AS temperature,
       CASE WHEN s.ts_utc >= t.ts_utc - INTERVAL 3 HOUR THEN s.ts_utc END AS sky_ts,
       CASE WHEN sky_ts IS NOT NULL THEN s.description END AS description
FROM temperatures t ASOF LEFT JOIN skies s ON s.city = t.city AND s.ts_utc <= t.ts_utc
