SELECT city, position, neighbour, distance_km FROM station_neighbours WHERE position <= 5
