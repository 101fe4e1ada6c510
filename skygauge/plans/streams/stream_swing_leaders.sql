SELECT country, year, rank, city, swing FROM swings WHERE origin = 'live' AND rank <= 3
