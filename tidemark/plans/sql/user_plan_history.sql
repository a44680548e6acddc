-- user_plan_history: expected result, stated in DuckDB SQL over the raw tables.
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
)
SELECT user_id, account_status, account_tier, is_active_user, updated_at, updated_at AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to,
       md5(concat_ws('-', coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(strftime(updated_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN '' ELSE '.' || strftime(updated_at, '%f') END, '_dbt_utils_surrogate_key_null_'))) AS version_id
FROM stg_users WHERE updated_at IS NOT NULL
