SELECT file_id, line_no, city, ts_utc, metric, cell, value
FROM cleaned_numbers WHERE grade = 'repaired'
