SELECT city, ts_utc, description FROM sky_cells
