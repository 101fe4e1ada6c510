SELECT * EXCLUDE (origin, readings) FROM country_months WHERE origin = 'raw'
