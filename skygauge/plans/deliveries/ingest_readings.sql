SELECT city, ts_utc, metric, value, grade = 'repaired' AS repaired,
       year(ts_utc)::INT AS year, month(ts_utc)::INT AS month
FROM cleaned_numbers
