WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY paid DESC) AS place,
           count(*) OVER (PARTITION BY year) AS n
    FROM (SELECT year, sum(amount) AS paid FROM general
          WHERE profile_id IS NOT NULL AND year IS NOT NULL GROUP BY year, profile_id)
    WHERE paid > 0
)
SELECT year, n AS recipients, sum(paid) AS total_amount,
       sum(paid) FILTER (place <= ceil(n / 100))::DOUBLE / sum(paid)::DOUBLE AS top_1_percent_share,
       sum(paid) FILTER (place <= ceil(n / 10))::DOUBLE / sum(paid)::DOUBLE AS top_10_percent_share,
       sum(paid * (n + 1 - 2 * place))::DOUBLE / (n * sum(paid)::DOUBLE) AS gini
FROM ranked GROUP BY year, n
