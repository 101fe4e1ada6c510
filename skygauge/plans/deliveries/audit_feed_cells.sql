SELECT network, metric, city,
       count(*) FILTER (grade = 'empty') AS empty_cells,
       count(*) FILTER (grade = 'junk') AS junk_cells,
       count(*) FILTER (grade = 'valid') AS valid_cells,
       count(*) FILTER (grade = 'repaired') AS repaired_cells,
       count(*) FILTER (grade = 'rejected') AS rejected_cells
FROM graded_cells GROUP BY ALL
