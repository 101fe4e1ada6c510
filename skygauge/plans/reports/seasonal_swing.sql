SELECT city, year, summer_mean, winter_mean, country, swing
FROM swings WHERE origin = 'raw' AND year IN (2016, 2017)
