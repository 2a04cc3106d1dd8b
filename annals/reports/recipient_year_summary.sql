SELECT IF(profile_id IS NULL, 'hospital', 'person') AS recipient_kind,
       coalesce(profile_id, hospital_id) AS recipient_id, year,
       count(is_general) AS general_rows, @total(amount * is_general) AS general_total,
       count(is_research) AS research_rows, @total(amount * is_research) AS research_total,
       count(is_stake) AS ownership_rows, @total(amount * is_stake) AS ownership_value,
       count(DISTINCT payer_id) AS payers
FROM (SELECT 1 AS is_general, * FROM general
      UNION ALL BY NAME SELECT 1 AS is_research, * FROM research
      UNION ALL BY NAME SELECT 1 AS is_stake, * FROM ownership)
WHERE recipient_id IS NOT NULL GROUP BY ALL
