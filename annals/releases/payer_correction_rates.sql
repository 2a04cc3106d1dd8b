SELECT year, payer_id, count(*) AS records,
       count(*) FILTER (status = 'added') AS late,
       count(*) FILTER (status = 'changed') AS changed,
       count(*) FILTER (status = 'dropped') AS withdrawn,
       @total(late_amount) AS late_total, @total(withdrawn_amount) AS withdrawn_total,
       count(*) FILTER (status != 'unchanged') / count(*) AS corrected_share
FROM (SELECT *, IF(status = 'added', new_amount, NULL) AS late_amount,
             IF(status = 'dropped', old_amount, NULL) AS withdrawn_amount
      FROM version_pairs)
GROUP BY year, payer_id
