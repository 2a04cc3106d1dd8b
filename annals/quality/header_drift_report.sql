WITH pairs AS (
    SELECT dataset, year(period)::INTEGER AS year, names, headings,
           lag(year(period)::INTEGER) OVER years AS previous_year,
           lag(names) OVER years AS old_names, lag(headings) OVER years AS old_headings
    FROM winning_headers WINDOW years AS (PARTITION BY dataset ORDER BY period)
), compared AS (
    SELECT *, list_position(old_names, column_name) AS old_position,
           list_position(names, column_name) AS new_position,
           old_headings[old_position] AS old_heading, headings[new_position] AS new_heading
    FROM (SELECT *, unnest(list_distinct(names || old_names)) AS column_name
          FROM pairs WHERE previous_year IS NOT NULL)
)
SELECT dataset, year, column_name, previous_year,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped'
            WHEN old_heading != new_heading THEN 'respelled'
            WHEN old_position != new_position THEN 'moved' END AS change,
       old_heading, new_heading, old_position, new_position
FROM compared WHERE change IS NOT NULL
