WITH named AS (
    SELECT payer_id, year, nullif(trim(payer_name), '') AS name,
           count(name) OVER (PARTITION BY payer_id, name) AS found
    FROM (SELECT * FROM general UNION ALL BY NAME SELECT * FROM research
          UNION ALL BY NAME SELECT * FROM ownership)
    WHERE payer_id IS NOT NULL
)
SELECT payer_id, first(name ORDER BY found DESC, name) AS payer_name,
       count(DISTINCT name) AS spellings,
       count(DISTINCT regexp_replace(upper(name), '[^\p{L}\p{Nd}]', '', 'g')) AS distinct_names,
       count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM named GROUP BY payer_id
