WITH expected AS (
    SELECT printf('PGYR%02d_P011824.ZIP', year - 2000) AS file_name, make_date(year, 12, 31) AS period
    FROM range(2016, 2023) AS years(year)
    UNION ALL SELECT 'PHPRFL_P011824.ZIP', NULL
)
SELECT root_id, file_name, period
FROM (SELECT root_id FROM archives UNION SELECT root_id FROM landed_files) AS roots, expected
WHERE NOT EXISTS (
    SELECT 1 FROM archives a WHERE a.root_id = roots.root_id AND a.file_name = expected.file_name)
