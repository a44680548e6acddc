-- events_log_build: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_usage_events AS (
    SELECT id AS event_id, user_id, event_type, product, TRY_CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
           session_id, page_url, feature_name, duration_seconds, properties, timezone('UTC', loaded_at) AS loaded_at
    FROM usage_events
),
stg_tracks AS (
    SELECT id AS track_id, CAST(user_id AS BIGINT) AS user_id, anonymous_id, event AS event_name,
           TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, TRY_CAST(received_at AS TIMESTAMP) AS received_at,
           context_page_url, context_user_agent, context_ip, context_locale, timezone('UTC', loaded_at) AS loaded_at
    FROM track_events
)
SELECT CAST(event_id AS VARCHAR) AS event_id, user_id, 'app_db' AS event_source, event_type AS event_name, product,
       event_timestamp, session_id, duration_seconds
FROM stg_usage_events
UNION ALL
SELECT track_id, user_id, 'segment', event_name, NULL, event_timestamp, NULL, NULL FROM stg_tracks
