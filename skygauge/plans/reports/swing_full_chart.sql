SELECT * EXCLUDE (origin) FROM swing_charts WHERE origin = 'raw'
