SELECT *, 4 * clear >= 3 * observations AS is_clear FROM delivered_sky_days
