WITH fences AS (
    SELECT *, rising[(peers + 3) // 4]::DECIMAL(38, 2) AS q1,
           rising[(3 * peers + 3) // 4]::DECIMAL(38, 2) AS q3, q3 + 10 * (q3 - q1) AS upper_fence
    FROM (SELECT nature_of_payment, recipient_specialty, count(*) AS peers,
                 list(amount ORDER BY amount) AS rising
          FROM general WHERE amount > 0 GROUP BY ALL)
)
SELECT row_id, record_id, g.nature_of_payment, g.recipient_specialty, amount, peers, upper_fence
FROM general g JOIN fences f ON f.nature_of_payment IS NOT DISTINCT FROM g.nature_of_payment
                            AND f.recipient_specialty IS NOT DISTINCT FROM g.recipient_specialty
WHERE peers >= 20 AND amount > upper_fence
