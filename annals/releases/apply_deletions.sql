SELECT dataset, row_id, record_id, year, amount
FROM (SELECT 'general' AS dataset, * FROM general
      UNION ALL BY NAME SELECT 'research' AS dataset, * FROM research
      UNION ALL BY NAME SELECT 'ownership' AS dataset, * FROM ownership)
ANTI JOIN notices USING (dataset, record_id)
