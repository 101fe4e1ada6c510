SELECT * EXCLUDE (origin) FROM country_months WHERE origin = 'live'
