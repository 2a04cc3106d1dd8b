WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY payer_id) AS recipients
    FROM (SELECT DISTINCT payer_id, profile_id FROM general WHERE profile_id IS NOT NULL)
)
SELECT a.payer_id AS payer_a, b.payer_id AS payer_b, count(*) AS shared,
       a.recipients AS recipients_a, b.recipients AS recipients_b,
       shared / (a.recipients + b.recipients - shared) AS jaccard
FROM paid a JOIN paid b ON a.profile_id = b.profile_id AND a.payer_id < b.payer_id
GROUP BY 1, 2, 4, 5 HAVING shared >= 5
