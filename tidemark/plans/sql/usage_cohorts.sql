-- usage_cohorts: expected result, stated in DuckDB SQL over the raw tables.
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
usage_cohorts AS (
    SELECT a.signup_cohort, a.activity_date, a.months_since_signup, z.cohort_size, a.active_users,
           round((100 * CAST(a.active_users AS DOUBLE) / z.cohort_size) * 100) / 100 AS retention_rate, a.total_events
    FROM (
        SELECT c.signup_cohort, e.activity_date,
               (year(e.activity_date) - year(c.signup_cohort)) * 12 + month(e.activity_date) - month(c.signup_cohort) AS months_since_signup,
               count(DISTINCT e.user_id) AS active_users, CAST(sum(e.event_count) AS BIGINT) AS total_events
        FROM user_engagement_daily AS e
        JOIN (SELECT user_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS signup_cohort FROM stg_users) AS c
          ON c.user_id = e.user_id
        WHERE (year(e.activity_date) - year(c.signup_cohort)) * 12 + month(e.activity_date) - month(c.signup_cohort) >= 0
        GROUP BY 1, 2, 3
    ) AS a
    JOIN (
        SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS signup_cohort, count(*) AS cohort_size
        FROM stg_users GROUP BY 1
    ) AS z ON z.signup_cohort = a.signup_cohort
)
SELECT * FROM usage_cohorts
