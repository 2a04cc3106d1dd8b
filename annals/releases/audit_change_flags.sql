SELECT year, upper(trim(change_type)) AS flag, status, count(*) AS records,
       @total(new_amount) AS total_amount,
       CASE WHEN flag IN ('NEW', 'ADD') THEN status = 'added'
            WHEN flag IN ('CHANGED', 'UNCHANGED') THEN status = lower(flag) END AS agrees
FROM version_pairs WHERE status != 'dropped' GROUP BY year, flag, status
