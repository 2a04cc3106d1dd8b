SELECT dataset, row_id, year, record_id, payer_id, e.profile_id, amount, payment_date,
       p.profile_id IS NOT NULL AS has_profile, provider_number, specialty,
       upper(trim(coalesce(p.state, recipient_state))) AS state
FROM (SELECT 'general' AS dataset, * FROM general
      UNION ALL BY NAME SELECT 'research' AS dataset, * FROM research
      UNION ALL BY NAME
      SELECT 'ownership' AS dataset, * REPLACE (@money(total_amount_invested_usdollars) AS amount)
      FROM ownership) e
LEFT JOIN (SELECT DISTINCT * FROM recipient_profiles) p ON p.profile_id = e.profile_id
