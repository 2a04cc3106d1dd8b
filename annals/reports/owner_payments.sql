WITH stakes AS (
    SELECT profile_id, payer_id, year, @total(amount) AS ownership_value FROM ownership
    WHERE profile_id IS NOT NULL AND payer_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), with_general AS (
    SELECT stakes.*, count(row_id) AS general_rows, @total(amount) AS general_total
    FROM stakes LEFT JOIN general USING (profile_id, payer_id, year) GROUP BY ALL
)
SELECT s.*, count(row_id) AS research_rows, @total(amount) AS research_total
FROM with_general s
LEFT JOIN research r ON r.payer_id = s.payer_id AND r.year = s.year
                    AND list_contains(r.investigators || [r.profile_id], s.profile_id)
GROUP BY ALL
