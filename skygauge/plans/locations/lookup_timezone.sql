SELECT report_id, polygon_id, tz, coalesce(matches, 0) AS matches
FROM reports LEFT JOIN report_zones USING (report_id)
