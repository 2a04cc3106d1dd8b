SELECT payer_id, profile_id, payment_date, amount, nature_of_payment,
       count(DISTINCT record_id) AS records, min(record_id) AS first_record_id,
       (amount::DECIMAL(38, 2) * (records - 1))::DECIMAL(38, 2) AS excess_amount
FROM general
WHERE payer_id IS NOT NULL AND profile_id IS NOT NULL AND payment_date IS NOT NULL
  AND amount IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING records > 1
