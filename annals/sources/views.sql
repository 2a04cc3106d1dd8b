-- The views that the jobs' SQL statements share.
WITH general AS (
    SELECT *, @year(file_name) AS year, @release(file_name) AS release_date,
           @money(total_amount_of_payment_us_dollars) AS amount,
           @date(date_of_payment) AS payment_date
    FROM general_records
), earlier AS (
    SELECT *, @year(file_name) AS year, @release(file_name) AS release_date,
           @money(total_amount_of_payment_us_dollars) AS amount,
           @date(date_of_payment) AS payment_date
    FROM general_prior
), research AS (
    SELECT *, @year(file_name) AS year,
           @money(total_amount_of_payment_usdollars) AS amount,
           @date(date_of_payment) AS payment_date,
           list_distinct([investigator_1_profile_id, investigator_2_profile_id,
                          investigator_3_profile_id]) AS investigators
    FROM research_records
), ownership AS (
    SELECT *, @year(file_name) AS year, @money(value_of_interest) AS amount
    FROM ownership_records
), notices AS (
    SELECT record_id, lower(trim(payment_type)) AS dataset
    FROM removed_records WHERE record_id IS NOT NULL
), winning_general AS (
    SELECT * FROM general WHERE year IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY year ORDER BY release_date DESC NULLS LAST, file_name DESC) = 1
), winning_earlier AS (
    SELECT * FROM earlier WHERE year IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY year ORDER BY release_date DESC NULLS LAST, file_name DESC) = 1
), old_versions AS (
    SELECT * FROM winning_earlier WHERE record_id IS NOT NULL AND year IN (SELECT year FROM general)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY year, record_id)
), new_versions AS (
    SELECT * FROM winning_general WHERE record_id IS NOT NULL AND year IN (SELECT year FROM earlier)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY year, record_id)
), version_pairs AS (
    SELECT year, record_id, n.change_type, o.amount AS old_amount, n.amount AS new_amount,
           IF(n.row_id IS NULL, o.payer_id, n.payer_id) AS payer_id,
           concat_ws(',',
               IF(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
               IF(o.payment_date IS DISTINCT FROM n.payment_date, 'date', NULL),
               IF(o.dispute_status IS DISTINCT FROM n.dispute_status, 'dispute_status', NULL),
               IF(o.hospital_id IS DISTINCT FROM n.hospital_id, 'hospital_id', NULL),
               IF(o.nature_of_payment IS DISTINCT FROM n.nature_of_payment, 'nature_of_payment', NULL),
               IF(o.payer_id IS DISTINCT FROM n.payer_id, 'payer_id', NULL),
               IF(o.profile_id IS DISTINCT FROM n.profile_id, 'profile_id', NULL)) AS differing,
           CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'dropped'
                WHEN differing != '' THEN 'changed' ELSE 'unchanged' END AS status
    FROM old_versions o FULL JOIN new_versions n USING (year, record_id)
), landed AS (
    SELECT *, period IS NOT NULL AND row_number() OVER (
                  PARTITION BY root_id, dataset, period
                  ORDER BY release_date DESC NULLS LAST, file_name DESC) = 1 AS is_winner,
           count(*) OVER (PARTITION BY root_id, dataset, period)::INTEGER AS files_for_period
    FROM (SELECT *, @dataset(file_name) AS dataset, @period(file_name) AS period,
                 @release(file_name) AS release_date
          FROM landed_files WHERE folder = 'main')
    WHERE dataset IS NOT NULL
), headers AS (
    SELECT *, list_transform(headings, lambda h: @normal(h)) AS names
    FROM (SELECT file_name, @dataset(file_name) AS dataset, @period(file_name) AS period,
                 @release(file_name) AS release_date,
                 IF(trim(text) = '', [], @fields(text)) AS headings
          FROM (SELECT *, regexp_replace(header, '^\x{FEFF}', '') AS text FROM csv_files))
), winning_headers AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, period)::INTEGER AS files_for_period
    FROM headers WHERE dataset IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset, period ORDER BY release_date DESC NULLS LAST, file_name DESC) = 1
), csv_rows AS (
    -- Each non-blank line of a dataset's file, with its fields by column name.
    SELECT *, map(names, list_resize(fields, len(names))) AS field
    FROM (SELECT *, @fields(line) AS fields FROM csv_lines JOIN headers USING (file_name)
          WHERE trim(line) != '' AND dataset IS NOT NULL)
), winning_rows AS (
    SELECT * FROM csv_rows WHERE file_name IN (SELECT file_name FROM winning_headers)
)
