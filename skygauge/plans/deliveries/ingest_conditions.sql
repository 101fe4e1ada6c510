SELECT city, ts_utc, description, coalesce(description = 'sky is clear', false) AS is_clear,
       year(ts_utc)::INT AS year, month(ts_utc)::INT AS month
FROM sky_cells
