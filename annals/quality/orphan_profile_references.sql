WITH mentions AS (
    SELECT 'general' AS dataset, profile_id FROM general
    UNION ALL SELECT 'ownership', profile_id FROM ownership
    UNION ALL SELECT 'research', unnest(list_distinct(investigators || [profile_id])) FROM research
)
SELECT profile_id, count(*) FILTER (dataset = 'general') AS general_rows,
       count(*) FILTER (dataset = 'research') AS research_rows,
       count(*) FILTER (dataset = 'ownership') AS ownership_rows,
       (SELECT min(p.profile_id) FROM recipient_profiles p
        WHERE regexp_full_match(trim(m.profile_id), '\d{1,9}')
          AND p.profile_id = lpad(trim(m.profile_id), 9, '0')) AS repaired_id
FROM mentions m
WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM recipient_profiles)
GROUP BY profile_id
