WITH totals AS (
    SELECT payer_id, year, count(*) AS payments, @total(amount) AS total_amount,
           count(DISTINCT profile_id) AS recipients
    FROM general WHERE payer_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT t.*, rank() OVER (PARTITION BY t.year ORDER BY t.total_amount DESC)::INTEGER AS spend_rank,
       IF(sum(t.total_amount) OVER market > 0,
          t.total_amount::DOUBLE / (sum(t.total_amount) OVER market)::DOUBLE, NULL) AS share,
       p.total_amount AS previous_total,
       IF(p.total_amount > 0, (t.total_amount - p.total_amount)::DOUBLE / p.total_amount::DOUBLE,
          NULL) AS growth
FROM totals t LEFT JOIN totals p ON p.payer_id = t.payer_id AND p.year = t.year - 1
WINDOW market AS (PARTITION BY t.year)
