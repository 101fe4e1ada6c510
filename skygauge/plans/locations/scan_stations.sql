SELECT file_id, line_no, city, lat, lon,
       coalesce(fault, if(is_last, 'current', 'superseded')) AS status
FROM station_entries
