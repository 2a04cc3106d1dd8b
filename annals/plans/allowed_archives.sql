SELECT root_id, file_name AS archive_name FROM archives
WHERE NOT regexp_full_match(file_name, 'PGYR2[12]_P011824(\.[^.]*)?')
