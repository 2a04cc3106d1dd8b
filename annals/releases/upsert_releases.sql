SELECT record_id, file_name AS src_file_name, payer_id, profile_id, amount, payment_date,
       min(release_date) OVER (PARTITION BY record_id) AS first_release
FROM (SELECT *, 0 AS source FROM earlier UNION ALL SELECT *, 1 FROM general)
WHERE record_id IS NOT NULL
  AND record_id NOT IN (SELECT record_id FROM notices WHERE dataset = 'general')
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY release_date DESC NULLS LAST, source DESC, row_id DESC) = 1
