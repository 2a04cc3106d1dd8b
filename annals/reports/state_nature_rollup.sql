SELECT (3 - grouping(year) - grouping(state) - grouping(nature_of_payment))::INTEGER AS level,
       year, state, nature_of_payment, count(*) AS payments, @total(amount) AS total_amount,
       count(DISTINCT profile_id) AS recipients,
       count(*) FILTER (lower(trim(dispute_status)) = 'yes') AS disputed
FROM (SELECT *, upper(trim(recipient_state)) AS state FROM general)
GROUP BY ROLLUP (year, state, nature_of_payment)
