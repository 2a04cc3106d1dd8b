WITH gaps AS (
    SELECT *, payment_date - lag(payment_date) OVER (
                  PARTITION BY payer_id, profile_id ORDER BY payment_date) AS gap
    FROM general WHERE payer_id IS NOT NULL AND profile_id IS NOT NULL AND payment_date IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 365) OVER (
                  PARTITION BY payer_id, profile_id ORDER BY payment_date) AS spell
    FROM gaps
)
SELECT payer_id, profile_id, spell::INTEGER AS spell, min(payment_date) AS first_date,
       max(payment_date) AS last_date, count(*) AS payments, @total(amount) AS total_amount
FROM numbered GROUP BY ALL
