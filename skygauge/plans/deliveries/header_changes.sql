WITH successions AS (
    SELECT file_id, lag(file_id) OVER (
               PARTITION BY network, metric ORDER BY delivered_at, file_id
           ) AS previous_file_id
    FROM headers QUALIFY previous_file_id IS NOT NULL
), positions AS (
    SELECT file_id AS of_file, city, max(position) AS position FROM header_columns GROUP BY ALL
)
SELECT file_id, city, previous_file_id,
       CASE WHEN earlier.position IS NULL THEN 'added'
            WHEN later.position IS NULL THEN 'removed' ELSE 'moved' END AS change,
       earlier.position AS old_position, later.position AS new_position
FROM (SELECT * FROM successions JOIN positions ON of_file = previous_file_id) earlier
FULL JOIN (SELECT * FROM successions JOIN positions ON of_file = file_id) later
    USING (file_id, previous_file_id, city)
WHERE earlier.position IS DISTINCT FROM later.position
