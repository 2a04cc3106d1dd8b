SELECT year, payer_id, count(*) AS payments, @total(amount) AS total_amount,
       count(DISTINCT profile_id) AS recipients, refreshed
FROM (SELECT *, true AS refreshed FROM winning_general
      UNION ALL
      SELECT *, false FROM winning_earlier WHERE year NOT IN (SELECT year FROM winning_general))
GROUP BY ALL
