SELECT a.city, a.year, a.country, a.summer_mean, a.winter_mean, a.swing, a.rank, b.rank AS prev_rank
FROM swings a LEFT JOIN swings b ON b.origin = a.origin AND b.city = a.city AND b.year = a.year - 1
WHERE a.origin = 'live'
