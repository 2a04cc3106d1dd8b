WITH named AS (
    SELECT record_id, count(*) AS found FROM notices WHERE dataset = 'general' GROUP BY ALL
), seen AS (
    SELECT record_id, max(release_date) AS last_release
    FROM (SELECT * FROM earlier UNION ALL SELECT * FROM general) GROUP BY ALL
)
SELECT record_id,
       CASE WHEN record_id IN (SELECT record_id FROM general) THEN IF(found > 0, 'still_published', NULL)
            WHEN found > 0 THEN IF(record_id IN (SELECT record_id FROM earlier), 'confirmed', 'unknown')
            WHEN record_id IN (SELECT record_id FROM earlier WHERE year IN (SELECT year FROM general))
                THEN 'unannounced' END AS status,
       coalesce(found, 0) AS notices, last_release
FROM named FULL JOIN seen USING (record_id) WHERE status IS NOT NULL
