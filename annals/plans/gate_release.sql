WITH o AS (
    SELECT year, count(*) AS n, count(record_id) AS ids, count(amount) AS amounts
    FROM winning_earlier GROUP BY year
), n AS (
    SELECT year, count(*) AS n, count(record_id) AS ids, count(amount) AS amounts
    FROM winning_general GROUP BY year
), judged AS (
    SELECT year, coalesce(o.n, 0) AS rows_before, n.n AS rows_offered,
           CASE WHEN 10 * n.n < 9 * o.n THEN 'rows'
                WHEN 10 * n.ids < 9 * o.ids THEN 'ids'
                WHEN 10 * n.amounts < 9 * o.amounts THEN 'amounts' END AS reason
    FROM n LEFT JOIN o USING (year)
)
SELECT make_date(year, 12, 31) AS src_file_date,
       CASE WHEN reason IS NOT NULL THEN 'held' WHEN rows_before > 0 THEN 'replaced' ELSE 'added' END AS action,
       reason, rows_before, rows_offered, IF(reason IS NULL, rows_offered, rows_before) AS rows_after
FROM judged
