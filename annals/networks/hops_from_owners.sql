WITH RECURSIVE listed AS (
    SELECT DISTINCT * FROM (SELECT study_id, unnest(investigators) AS profile_id FROM research)
), links AS (
    SELECT DISTINCT a.profile_id AS source, b.profile_id AS target
    FROM listed a JOIN listed b USING (study_id)
), reached(profile_id, hops, nearest_owner) USING KEY (profile_id) AS (
    SELECT DISTINCT profile_id, 0, profile_id FROM listed
    WHERE profile_id IN (SELECT profile_id FROM ownership)
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_owner) FROM reached JOIN links ON source = profile_id
    WHERE target NOT IN (SELECT profile_id FROM recurring.reached) GROUP BY target
)
SELECT * FROM (SELECT DISTINCT profile_id FROM listed) LEFT JOIN reached USING (profile_id)
