SELECT file_id, coalesce(len(titles), 0)::INT AS cities,
       count(*) FILTER (is_header) AS header_lines,
       count(ts_utc) AS data_lines,
       count(*) FILTER (NOT is_header AND ts_utc IS NULL) AS bad_lines,
       count(ts_utc) FILTER (len(fields) < coalesce(len(titles), 0) + 1) AS short_lines,
       count(ts_utc) FILTER (len(fields) > coalesce(len(titles), 0) + 1) AS long_lines,
       count(ts_utc) - count(DISTINCT ts_utc) AS repeated_times,
       min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM parsed_lines LEFT JOIN headers USING (file_id)
GROUP BY 1, 2
