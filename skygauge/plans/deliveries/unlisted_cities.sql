SELECT source, city, count(*) AS occurrences
FROM (
    SELECT 'readings' AS source, city FROM readings
    UNION ALL SELECT 'conditions', city FROM conditions
    UNION ALL SELECT 'feed_lines', city FROM header_columns
) ANTI JOIN stations USING (city)
GROUP BY ALL
