SELECT row_id, total_amount_of_payment_us_dollars AS text, @double(text) AS value
FROM general_records
