-- campaigns_dim_build: expected result, stated in DuckDB SQL over the raw tables.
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
channel_rules AS (
    SELECT coalesce(utm_source, '') AS rule_source, coalesce(utm_medium, '') AS rule_medium, min(channel) AS rule_channel
    FROM utm_channels GROUP BY 1, 2
)
SELECT md5(concat_ws('-', coalesce(d.utm_source, '_dbt_utils_surrogate_key_null_'), coalesce(d.utm_medium, '_dbt_utils_surrogate_key_null_'), coalesce(d.utm_campaign, '_dbt_utils_surrogate_key_null_'))) AS campaign_id,
       d.utm_source, d.utm_medium, d.utm_campaign, coalesce(c.rule_channel, 'other') AS channel
FROM (SELECT DISTINCT utm_source, utm_medium, utm_campaign FROM stg_users WHERE utm_campaign IS NOT NULL) AS d
LEFT JOIN channel_rules AS c ON coalesce(d.utm_source, '') = c.rule_source AND coalesce(d.utm_medium, '') = c.rule_medium
