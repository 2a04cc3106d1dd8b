SELECT dataset, year, count(*) AS row_count,
       count(*) FILTER (@int(program_year) IS NULL) AS program_year_unreadable,
       count(*) FILTER (@int(program_year) != year) AS program_year_differs,
       count(*) - count(payment_date) AS undated,
       count(*) FILTER (payment_date < make_date(year, 1, 1)) AS paid_before,
       count(*) FILTER (payment_date > make_date(year, 12, 31)) AS paid_after,
       count(*) FILTER (payment_date > @date(payment_publication_date)) AS paid_after_publication,
       coalesce(sum(amount) FILTER (
           payment_date NOT BETWEEN make_date(year, 1, 1) AND make_date(year, 12, 31)), 0
       ) AS misplaced_total
FROM (SELECT 'general' AS dataset, * FROM general
      UNION ALL BY NAME SELECT 'research' AS dataset, * FROM research)
WHERE year IS NOT NULL GROUP BY dataset, year
