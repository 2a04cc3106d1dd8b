WITH pooled AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY release_date) AS edition
    FROM (SELECT *, 0 AS source FROM earlier UNION ALL SELECT *, 1 FROM general)
    WHERE year IS NOT NULL AND release_date IS NOT NULL
), states AS (
    SELECT * FROM pooled WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, record_id, edition ORDER BY source DESC, row_id DESC) = 1
), runs AS (
    SELECT year, record_id, amount, payment_date, nature_of_payment,
           min(release_date) AS valid_from, max(edition) + 1 AS edition
    FROM (SELECT *, edition - row_number() OVER (
                        PARTITION BY year, record_id, amount, payment_date, nature_of_payment
                        ORDER BY edition) AS island
          FROM states)
    GROUP BY year, record_id, amount, payment_date, nature_of_payment, island
)
SELECT year, record_id,
       row_number() OVER (PARTITION BY year, record_id ORDER BY valid_from)::INTEGER AS version,
       valid_from, following.release_date AS valid_to,
       CASE WHEN states.row_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'dropped'
       END AS ended_by,
       runs.amount, runs.payment_date, runs.nature_of_payment
FROM runs
LEFT JOIN (SELECT DISTINCT year, edition, release_date FROM pooled) following USING (year, edition)
LEFT JOIN states USING (year, record_id, edition)
