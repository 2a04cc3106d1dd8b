SELECT file_name, position::INTEGER AS position, headings[position] AS raw_heading,
       names[position] AS column_name,
       CASE WHEN column_name IS NULL THEN 'empty'
            WHEN column_name IN ('src_file_date', 'src_file_name', 'load_date') THEN 'reserved'
            WHEN len(list_filter(names, lambda n: n = names[position])) > 1 THEN 'clash'
       END AS problem
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS position FROM headers)
