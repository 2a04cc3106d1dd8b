SELECT row_id, record_id, profile_id, payer_id,
       @double(g.total_amount_of_payment_us_dollars) AS total_amount_of_payment_us_dollars,
       payment_date AS date_of_payment,
       @int(g.number_of_payments_included_in_total_amount)
           AS number_of_payments_included_in_total_amount,
       @int(g.program_year) AS program_year,
       @date(g.payment_publication_date) AS payment_publication_date,
       make_date(year, 12, 31) AS src_file_date, file_name AS src_file_name,
       DATE '2024-02-01' AS load_date
FROM general g
