-- stg_usage_events: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_usage_events AS (
    SELECT id AS event_id, user_id, event_type, product, TRY_CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
           session_id, page_url, feature_name, duration_seconds, properties, timezone('UTC', loaded_at) AS loaded_at
    FROM usage_events
)
SELECT * FROM stg_usage_events
