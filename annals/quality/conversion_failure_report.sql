WITH cells AS (
    SELECT 'general' AS dataset, file_name, column_name, text FROM general_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        program_year, payment_publication_date, date_of_payment,
        total_amount_of_payment_us_dollars, number_of_payments_included_in_total_amount))
    UNION ALL
    SELECT 'research', file_name, column_name, text FROM research_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        program_year, payment_publication_date, date_of_payment, total_amount_of_payment_usdollars))
    UNION ALL
    SELECT 'ownership', file_name, column_name, text FROM ownership_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        program_year, payment_publication_date, total_amount_invested_usdollars, value_of_interest))
    UNION ALL
    SELECT 'deleted', file_name, 'program_year', program_year FROM removed_records
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, file_name, column_name, text) AS found,
           CASE WHEN column_name LIKE '%date%' THEN @date(text) IS NOT NULL
                WHEN column_name = 'program_year' OR column_name LIKE 'number%'
                    THEN @int(text) IS NOT NULL
                ELSE @double(text) IS NOT NULL END AS converts
    FROM cells
)
SELECT dataset, file_name, column_name, count(*) - count(text) AS missing,
       count(*) FILTER (converts) AS converted, count(text) FILTER (NOT converts) AS failed,
       first(text ORDER BY found DESC, text) FILTER (text IS NOT NULL AND NOT converts)
           AS top_failed_value
FROM judged GROUP BY ALL
