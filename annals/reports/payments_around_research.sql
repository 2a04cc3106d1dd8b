WITH firsts AS (
    SELECT payer_id, profile_id, min(payment_date) AS first_research_date
    FROM (SELECT payer_id, payment_date, unnest(investigators) AS profile_id FROM research)
    WHERE payer_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL
), paid AS (
    SELECT *, IF(first_research_date - payment_date BETWEEN 1 AND 365, 1, NULL) AS is_before,
           IF(payment_date - first_research_date BETWEEN 0 AND 364, 1, NULL) AS is_after
    FROM firsts LEFT JOIN general USING (payer_id, profile_id)
)
SELECT payer_id, profile_id, first_research_date,
       count(is_before) AS rows_before, @total(amount * is_before) AS total_before,
       count(is_after) AS rows_after, @total(amount * is_after) AS total_after,
       max(payment_date) FILTER (payment_date < first_research_date) AS last_general_date
FROM paid GROUP BY ALL
