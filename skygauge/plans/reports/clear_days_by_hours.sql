SELECT *, clear >= 14 AS is_clear FROM delivered_sky_days
