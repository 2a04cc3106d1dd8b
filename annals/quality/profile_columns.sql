WITH cells AS (
    SELECT *, count(text) OVER (PARTITION BY year, column_name, text) AS found
    FROM (SELECT @year(file_name) AS year, * EXCLUDE (row_id, file_name) FROM general_records)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (year))))
)
SELECT year, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(length(text))::INTEGER AS min_length,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY found DESC, text) AS top_value, max(found) AS top_count
FROM cells GROUP BY ALL
