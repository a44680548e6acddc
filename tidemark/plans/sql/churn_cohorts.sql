-- churn_cohorts: expected result, stated in DuckDB SQL over the raw tables.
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
stg_billing_customers AS (
    SELECT id AS customer_id, lower(trim(email, ' ' || chr(160))) AS email, name AS customer_name, description AS company_name,
           currency, default_payment_method, timezone('UTC', to_timestamp(created)) AS created_at,
           livemode AS is_live, delinquent AS is_delinquent, CAST(metadata_user_id AS BIGINT) AS user_id,
           timezone('UTC', loaded_at) AS loaded_at
    FROM billing_customers
),
stg_subscriptions AS (
    SELECT
        id AS subscription_id, user_id, plan_id, product, plan_name, billing_period,
        round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100 AS subscription_amount,
        round(CAST(discount_cents AS DOUBLE) / 100 * 100) / 100 AS discount_amount,
        lower(status) AS subscription_status,
        quantity,
        TRY_CAST(trial_start_date AS TIMESTAMP) AS trial_start_date,
        TRY_CAST(trial_end_date AS TIMESTAMP) AS trial_end_date,
        TRY_CAST(current_period_start AS TIMESTAMP) AS current_period_start,
        TRY_CAST(current_period_end AS TIMESTAMP) AS current_period_end,
        cancel_at_period_end,
        TRY_CAST(canceled_at AS TIMESTAMP) AS canceled_at,
        TRY_CAST(ended_at AS TIMESTAMP) AS ended_at,
        stripe_subscription_id, promo_code, payment_method,
        TRY_CAST(created_at AS TIMESTAMP) AS created_at,
        TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
        timezone('UTC', loaded_at) AS loaded_at,
        CASE WHEN billing_period = 'annual' THEN round((round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100) / 12 * 100) / 100 ELSE round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100 END AS monthly_amount,
        lower(status) IN ('active', 'trial', 'past_due') AS is_active,
        lower(status) = 'trial' AS is_trial,
        lower(status) = 'canceled' AS is_canceled
    FROM subscriptions
    WHERE deleted_at IS NULL
),
dim_customers AS (
    SELECT md5(concat_ws('-', coalesce(CAST(u.user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS customer_key,
           u.user_id, u.email, u.first_name, u.last_name, u.full_name, u.account_status, u.account_tier,
           u.company_name, u.company_size, u.industry, u.country_code, u.signup_source,
           u.utm_source, u.utm_medium, u.utm_campaign,
           b.customer_id AS stripe_customer_id, b.is_delinquent AS is_stripe_delinquent,
           CAST(coalesce(t.total_subscriptions, 0) AS BIGINT) AS total_subscriptions,
           CAST(coalesce(t.active_subscriptions, 0) AS BIGINT) AS active_subscriptions,
           CAST(coalesce(t.current_mrr_c, 0) AS DOUBLE) / 100 AS current_mrr,
           t.first_subscription_at, t.last_subscription_at, u.created_at, u.last_login_at, u.is_active_user
    FROM stg_users AS u
    LEFT JOIN (SELECT user_id, customer_id, is_delinquent FROM stg_billing_customers WHERE user_id IS NOT NULL) AS b
      ON b.user_id = u.user_id
    LEFT JOIN (
        SELECT user_id, count(*) AS total_subscriptions, count(*) FILTER (WHERE is_active) AS active_subscriptions,
               sum(CASE WHEN is_active THEN CAST(round((monthly_amount) * 100) AS BIGINT) END) AS current_mrr_c,
               min(created_at) AS first_subscription_at, max(created_at) AS last_subscription_at
        FROM stg_subscriptions WHERE user_id IS NOT NULL GROUP BY 1
    ) AS t ON t.user_id = u.user_id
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
cohort_rows AS (
    SELECT user_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS signup_cohort FROM dim_customers
)
SELECT a.signup_cohort, z.cohort_size, a.months_since_signup, a.active_users,
       round(100 * CAST(a.active_users AS DOUBLE) / z.cohort_size * 10) / 10 AS retention_pct
FROM (
    SELECT c.signup_cohort,
           (year(m.activity_month) - year(c.signup_cohort)) * 12 + month(m.activity_month) - month(c.signup_cohort) AS months_since_signup,
           count(DISTINCT c.user_id) AS active_users
    FROM (SELECT DISTINCT user_id, signup_cohort FROM cohort_rows) AS c
    JOIN (SELECT DISTINCT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS activity_month FROM user_engagement_daily) AS m
      ON m.user_id = c.user_id
    WHERE (year(m.activity_month) - year(c.signup_cohort)) * 12 + month(m.activity_month) - month(c.signup_cohort) >= 0
    GROUP BY 1, 2
) AS a
JOIN (SELECT signup_cohort, count(*) AS cohort_size FROM cohort_rows GROUP BY 1) AS z ON z.signup_cohort = a.signup_cohort
ORDER BY a.signup_cohort, a.months_since_signup
