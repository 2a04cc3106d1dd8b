SELECT row_id, record_id, make_date(year, 12, 31) AS src_file_date, file_name AS src_file_name,
       DATE '2024-02-01' AS load_date
FROM ownership
