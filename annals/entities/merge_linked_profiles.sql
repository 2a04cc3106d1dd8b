WITH RECURSIVE listed AS (
    SELECT DISTINCT profile_id FROM recipient_profiles
), links AS (
    SELECT * FROM (SELECT profile_id AS a, unnest([associated_profile_id_1, associated_profile_id_2]) AS b
                   FROM recipient_profiles)
    WHERE b IN (SELECT profile_id FROM listed)
), reach(profile_id, other) AS (
    SELECT profile_id, profile_id FROM listed
    UNION
    SELECT profile_id, b FROM reach JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = other
), paid AS (
    SELECT profile_id AS other, sum(amount) AS amount FROM general GROUP BY ALL
)
SELECT profile_id, min(other) AS master_profile_id, count(*) AS group_size,
       @total(amount) AS group_total
FROM reach LEFT JOIN paid USING (other) GROUP BY profile_id
