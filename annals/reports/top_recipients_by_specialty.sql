WITH paid AS (
    SELECT *, coalesce(sum(amount) OVER (PARTITION BY profile_id, year, payer_id), 0) AS from_payer
    FROM general JOIN (SELECT DISTINCT * FROM recipient_profiles) USING (profile_id)
    WHERE year IS NOT NULL AND specialty IS NOT NULL
)
SELECT year, specialty,
       row_number() OVER (
           PARTITION BY year, specialty ORDER BY @total(amount) DESC, profile_id)::INTEGER AS place,
       profile_id, last_name, count(*) AS payments, @total(amount) AS total_amount,
       first(payer_id ORDER BY from_payer DESC, payer_id) FILTER (payer_id IS NOT NULL)
           AS main_payer_id
FROM paid GROUP BY year, specialty, profile_id, last_name QUALIFY place <= 10
