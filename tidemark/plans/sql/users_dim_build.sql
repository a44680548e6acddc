-- users_dim_build: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_users AS (
    SELECT
        id AS user_id,
        lower(trim(email, ' ' || chr(160))) AS email,
        lower(trim(first_name, ' ' || chr(160))) AS first_name,
        lower(trim(last_name, ' ' || chr(160))) AS last_name,
        coalesce(lower(trim(first_name, ' ' || chr(160))), '') || ' ' || coalesce(lower(trim(last_name, ' ' || chr(160))), '') AS full_name,
        lower(users.account_status) AS account_status,
        account_tier, company_name, company_size, industry, country_code, signup_source,
        utm_source, utm_medium, utm_campaign, referral_code,
        uses_cloud_sync, uses_team_chat, uses_data_hub,
        TRY_CAST(created_at AS TIMESTAMP) AS created_at,
        TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
        TRY_CAST(last_login_at AS TIMESTAMP) AS last_login_at,
        TRY_CAST(trial_started_at AS TIMESTAMP) AS trial_started_at,
        TRY_CAST(trial_ended_at AS TIMESTAMP) AS trial_ended_at,
        timezone('UTC', loaded_at) AS loaded_at,
        users.account_status = 'active' AS is_active_user,
        coalesce(is_test_user, false) AS is_test_user,
        coalesce(is_internal_user, false) AS is_internal_user
    FROM users
    WHERE deleted_at IS NULL AND NOT coalesce(is_test_user, false)
),
stg_usage_events AS (
    SELECT id AS event_id, user_id, event_type, product, TRY_CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
           session_id, page_url, feature_name, duration_seconds, properties, timezone('UTC', loaded_at) AS loaded_at
    FROM usage_events
),
user_engagement_daily AS (
    SELECT user_id, product, CAST(event_timestamp AS DATE) AS activity_date,
           count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types,
           count(DISTINCT session_id) AS session_count,
           CAST(sum(coalesce(duration_seconds, 0)) AS BIGINT) AS total_duration_seconds
    FROM stg_usage_events GROUP BY 1, 2, 3
),
stg_identifies AS (
    SELECT id AS identify_id, CAST(user_id AS BIGINT) AS user_id, anonymous_id,
           TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, TRY_CAST(received_at AS TIMESTAMP) AS received_at,
           lower(trim(email, ' ' || chr(160))) AS email, name AS display_name, company_name, plan AS current_plan, context_ip,
           timezone('UTC', loaded_at) AS loaded_at
    FROM identify_calls
)
SELECT u.user_id, u.email, u.first_name, u.last_name, u.full_name, u.account_status, u.account_tier,
       u.company_name, u.company_size, u.industry, u.country_code, u.signup_source, u.created_at, u.last_login_at,
       u.is_active_user,
       CAST(coalesce(a.active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(a.total_events, 0) AS BIGINT) AS total_events,
       CAST(coalesce(a.total_sessions, 0) AS BIGINT) AS total_sessions,
       a.first_activity_date, a.last_activity_date, i.last_identified_at
FROM stg_users AS u
LEFT JOIN (
    SELECT user_id, count(DISTINCT activity_date) AS active_days, sum(event_count) AS total_events,
           sum(session_count) AS total_sessions, min(activity_date) AS first_activity_date,
           max(activity_date) AS last_activity_date
    FROM user_engagement_daily GROUP BY 1
) AS a ON a.user_id = u.user_id
LEFT JOIN (SELECT user_id, max(event_timestamp) AS last_identified_at FROM stg_identifies GROUP BY 1) AS i
  ON i.user_id = u.user_id
