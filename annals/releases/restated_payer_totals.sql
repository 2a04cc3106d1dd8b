WITH pooled AS (
    SELECT * FROM (SELECT * FROM earlier UNION ALL SELECT * FROM general)
    WHERE year IS NOT NULL AND release_date IS NOT NULL
), figures AS (
    SELECT r.year, r.release_date, p.payer_id, count(x.row_id) AS payments,
           @total(x.amount) AS total_amount
    FROM (SELECT DISTINCT year, release_date FROM pooled) r
    JOIN (SELECT DISTINCT year, payer_id FROM pooled) p ON p.year = r.year
    LEFT JOIN pooled x ON x.year = r.year AND x.release_date = r.release_date
                      AND x.payer_id IS NOT DISTINCT FROM p.payer_id
    GROUP BY ALL
)
SELECT *, payments - lag(payments) OVER releases AS payments_change,
       total_amount - lag(total_amount) OVER releases AS amount_change
FROM figures WINDOW releases AS (PARTITION BY year, payer_id ORDER BY release_date)
