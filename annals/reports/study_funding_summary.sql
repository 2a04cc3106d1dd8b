WITH named AS (
    SELECT *, nullif(trim(study_name), '') AS name, count(name) OVER (PARTITION BY study_id, name) AS found
    FROM research WHERE study_id IS NOT NULL
)
SELECT study_id, first(name ORDER BY found DESC, name) AS study_name, count(*) AS payments,
       @total(amount) AS total_amount, min(payment_date) AS first_date, max(payment_date) AS last_date,
       count(DISTINCT year) AS years, count(DISTINCT payer_id) AS payers,
       count(DISTINCT hospital_id) AS hospitals,
       len(list_distinct(flatten(list(named.investigators)))) AS investigators
FROM named GROUP BY study_id
