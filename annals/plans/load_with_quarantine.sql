WITH texts AS (
    SELECT *, field['date_of_payment'] AS paid, field['payment_publication_date'] AS published,
           field['number_of_payments_included_in_total_amount'] AS included,
           field['program_year'] AS stated_year, field['total_amount_of_payment_us_dollars'] AS price
    FROM winning_rows WHERE dataset = 'general'
), checked AS (
    SELECT *, concat_ws(',',
        IF(paid IS NOT NULL AND @date(paid) IS NULL, 'date_of_payment', NULL),
        IF(included IS NOT NULL AND @int(included) IS NULL,
           'number_of_payments_included_in_total_amount', NULL),
        IF(published IS NOT NULL AND @date(published) IS NULL, 'payment_publication_date', NULL),
        IF(stated_year IS NOT NULL AND @int(stated_year) IS NULL, 'program_year', NULL),
        IF(price IS NOT NULL AND @double(price) IS NULL, 'total_amount_of_payment_us_dollars', NULL)
    ) AS failed
    FROM texts
)
SELECT line_id, file_name, line,
       CASE WHEN len(string_split(line, '"')) % 2 = 0 THEN 'quotes'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN field['record_id'] IS NULL THEN 'no_record_id'
            WHEN failed != '' THEN 'bad_value' END AS reason,
       IF(reason = 'bad_value', failed, NULL) AS bad_columns
FROM checked WHERE reason IS NOT NULL
