-- user_feature_usage: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_usage_events AS (
    SELECT id AS event_id, user_id, event_type, product, TRY_CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
           session_id, page_url, feature_name, duration_seconds, properties, timezone('UTC', loaded_at) AS loaded_at
    FROM usage_events
),
user_feature_usage AS (
    SELECT user_id, product, feature_name, min(event_timestamp) AS first_used_at,
           max(event_timestamp) AS last_used_at, count(*) AS usage_count
    FROM stg_usage_events
    WHERE event_type = 'feature_used' AND feature_name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT * FROM user_feature_usage
