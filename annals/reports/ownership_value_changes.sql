WITH held AS (
    SELECT profile_id, payer_id, year, @total(amount) AS value FROM ownership
    WHERE profile_id IS NOT NULL AND payer_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT profile_id, payer_id, year,
       CASE WHEN now.value IS NULL THEN 'ended' WHEN before.value IS NOT NULL THEN 'held'
            WHEN year = min(year) OVER (PARTITION BY profile_id, payer_id) THEN 'new'
            ELSE 'resumed' END AS status,
       coalesce(now.value, 0) AS value, coalesce(now.value, 0) - before.value AS value_change
FROM held now FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM held) before
    USING (profile_id, payer_id, year)
WHERE year <= (SELECT max(year) FROM held)
