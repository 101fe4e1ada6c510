SELECT city, ts_utc, ts_local, value FROM afternoons
WHERE origin = 'raw' AND year(ts_local) IN (2016, 2017)
  AND month(ts_local) IN (1, 2, 3, 4, 6, 7, 8, 9)
