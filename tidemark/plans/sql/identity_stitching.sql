-- identity_stitching: expected result, stated in DuckDB SQL over the raw tables.
WITH RECURSIVE
pairs AS (
    SELECT anonymous_id, CAST(user_id AS BIGINT) AS user_id FROM track_events WHERE anonymous_id IS NOT NULL
    UNION ALL
    SELECT anonymous_id, CAST(user_id AS BIGINT) FROM identify_calls WHERE anonymous_id IS NOT NULL
),
edges AS (SELECT DISTINCT anonymous_id, user_id FROM pairs WHERE user_id IS NOT NULL),
reach(anonymous_id, other) USING KEY (anonymous_id, other) AS (
    SELECT anonymous_id, anonymous_id FROM (SELECT DISTINCT anonymous_id FROM pairs)
    UNION
    SELECT r.anonymous_id, e2.anonymous_id
    FROM reach AS r JOIN edges AS e1 ON e1.anonymous_id = r.other JOIN edges AS e2 ON e2.user_id = e1.user_id
)
SELECT r.anonymous_id, min(e.user_id) AS resolved_user_id, count(DISTINCT e.user_id) AS component_users
FROM reach AS r LEFT JOIN edges AS e ON e.anonymous_id = r.other
GROUP BY 1
