SELECT report_id, tz,
       date_sub('minute', ts_utc, timezone(tz, timezone('UTC', ts_utc)))::INT AS offset_minutes,
       trunc(offset_minutes / 60)::INT AS offset_hours
FROM reports JOIN report_zones USING (report_id)
WHERE ts_utc IS NOT NULL
