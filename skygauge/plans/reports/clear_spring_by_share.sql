SELECT year, cities FROM clear_springs
