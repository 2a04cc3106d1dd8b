SELECT d.payer_id, d.payment_date,
       count(*) FILTER (g.payment_date = d.payment_date) AS day_payments,
       coalesce(sum(amount) FILTER (g.payment_date = d.payment_date), 0) AS day_total,
       count(*) AS window_payments, @total(amount) AS window_total,
       count(DISTINCT profile_id) AS window_recipients
FROM (SELECT DISTINCT payer_id, payment_date FROM general) d
JOIN general g ON g.payer_id = d.payer_id AND g.payment_date BETWEEN d.payment_date - 89 AND d.payment_date
GROUP BY ALL
