WITH paid AS (
    SELECT * FROM general WHERE profile_id IS NOT NULL AND year IS NOT NULL
), people AS (
    SELECT profile_id, min(year) AS cohort_year, list(DISTINCT year) AS years,
           count(*) OVER (PARTITION BY min(year)) AS cohort_size
    FROM paid GROUP BY profile_id
)
SELECT cohort_year, year, cohort_size, count(DISTINCT profile_id) AS active,
       count(DISTINCT profile_id) FILTER (list_has_all(years, range(cohort_year, year + 1))) AS unbroken,
       active / cohort_size AS retention, @total(amount) AS total_amount
FROM paid JOIN people USING (profile_id) GROUP BY cohort_year, year, cohort_size
