SELECT row_id, date_of_payment AS text, @date(text) AS value FROM general_records
