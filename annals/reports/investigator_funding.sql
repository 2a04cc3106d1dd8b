SELECT investigator AS profile_id, year, count(*) AS payments, count(DISTINCT study_id) AS studies,
       count(DISTINCT payer_id) AS payers, @total(amount) AS associated_total,
       coalesce(fsum(amount::DOUBLE / len(investigators)), 0) AS allocated_total
FROM (SELECT *, unnest(investigators) AS investigator FROM research) GROUP BY investigator, year
