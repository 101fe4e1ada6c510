SELECT report_id, place_id, country, distance_km
FROM reports LEFT JOIN report_places USING (report_id)
