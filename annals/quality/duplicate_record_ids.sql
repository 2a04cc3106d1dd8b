WITH rows AS (
    SELECT 'general' AS dataset, * FROM general_records
    UNION ALL BY NAME SELECT 'research' AS dataset, * FROM research_records
    UNION ALL BY NAME SELECT 'ownership' AS dataset, * FROM ownership_records
), contents AS (
    SELECT dataset, record_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, file_name) FROM rows) GROUP BY ALL
)
SELECT dataset, record_id, count(*) AS row_count, count(DISTINCT file_name) AS files, versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM rows JOIN contents USING (dataset, record_id) GROUP BY ALL HAVING count(*) > 1
