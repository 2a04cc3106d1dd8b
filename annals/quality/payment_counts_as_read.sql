SELECT row_id, number_of_payments_included_in_total_amount AS text, @int(text) AS value
FROM general_records
