-- feature_adoption_report: expected result, stated in DuckDB SQL over the raw tables.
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
user_feature_usage AS (
    SELECT user_id, product, feature_name, min(event_timestamp) AS first_used_at,
           max(event_timestamp) AS last_used_at, count(*) AS usage_count
    FROM stg_usage_events
    WHERE event_type = 'feature_used' AND feature_name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT f.product, f.feature_name, f.adopters, p.product_users,
       CASE WHEN p.product_users > 0 THEN round((100 * CAST(f.adopters AS DOUBLE) / p.product_users) * 100) / 100 END AS adoption_rate_pct,
       f.total_usage, f.avg_usage_per_user, pf.starter_enabled, pf.professional_enabled, pf.enterprise_enabled
FROM (
    SELECT product, feature_name, count(DISTINCT user_id) AS adopters, CAST(sum(usage_count) AS BIGINT) AS total_usage,
           round((avg(usage_count)) * 10) / 10 AS avg_usage_per_user
    FROM user_feature_usage GROUP BY 1, 2
) AS f
LEFT JOIN (
    SELECT 'cloudsync' AS product, count(*) FILTER (WHERE uses_cloud_sync) AS product_users FROM stg_users
    UNION ALL SELECT 'teamchat', count(*) FILTER (WHERE uses_team_chat) FROM stg_users
    UNION ALL SELECT 'datahub', count(*) FILTER (WHERE uses_data_hub) FROM stg_users
) AS p ON p.product = f.product
LEFT JOIN (
    SELECT product, feature_name, min(starter_enabled) AS starter_enabled, min(professional_enabled) AS professional_enabled,
           min(enterprise_enabled) AS enterprise_enabled
    FROM product_features GROUP BY 1, 2
) AS pf ON pf.product = f.product AND pf.feature_name = f.feature_name
