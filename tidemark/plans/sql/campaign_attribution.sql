-- campaign_attribution: expected result, stated in DuckDB SQL over the raw tables.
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
),
user_acquisition_channels AS (
    SELECT u.user_id, u.email, u.signup_source, u.utm_source, u.utm_medium, u.utm_campaign, u.referral_code,
           coalesce(c.rule_channel, 'other') AS acquisition_channel, u.created_at AS signup_date,
           u.account_tier, u.account_status
    FROM stg_users AS u
    LEFT JOIN channel_rules AS c
      ON coalesce(u.utm_source, '') = c.rule_source AND coalesce(u.utm_medium, '') = c.rule_medium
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
campaign_attribution AS (
    SELECT a.utm_campaign, a.acquisition_channel, a.utm_source, a.utm_medium,
           count(DISTINCT a.user_id) AS users_acquired,
           count(DISTINCT s.subscription_id) AS subscriptions_created,
           CAST(coalesce(sum(CAST(round((s.monthly_amount) * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_mrr_generated,
           count(DISTINCT CASE WHEN s.is_active THEN s.subscription_id END) AS active_subscriptions
    FROM user_acquisition_channels AS a
    LEFT JOIN stg_subscriptions AS s ON s.user_id = a.user_id
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM campaign_attribution
