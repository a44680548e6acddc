-- subscriptions_dim_build: expected result, stated in DuckDB SQL over the raw tables.
WITH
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
dim_subscriptions AS (
    SELECT md5(concat_ws('-', coalesce(CAST(s.subscription_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS subscription_key,
           s.subscription_id, s.user_id, s.product, s.plan_name, s.billing_period, s.subscription_amount,
           s.discount_amount, s.monthly_amount, s.subscription_status,
           CASE WHEN s.ended_at IS NOT NULL THEN 'churned'
                WHEN s.canceled_at IS NOT NULL THEN 'canceled'
                WHEN s.subscription_status = 'trial' AND coalesce(CAST(s.trial_end_date AS DATE), DATE '1900-01-01') >= DATE '2026-01-01' THEN 'trial'
                WHEN s.subscription_status = 'trial' THEN 'expired_trial'
                ELSE s.subscription_status END AS derived_status,
           s.quantity, s.stripe_subscription_id, s.promo_code, s.payment_method, s.trial_start_date, s.trial_end_date,
           s.current_period_start, s.current_period_end, s.canceled_at, s.ended_at, s.created_at,
           s.is_active, s.is_trial, s.is_canceled,
           p.max_users AS plan_max_users, p.storage_gb AS plan_storage_gb, p.support_tier AS plan_support_tier
    FROM stg_subscriptions AS s
    LEFT JOIN (
        SELECT product, plan_name, billing_period, arg_min(max_users, plan_id) AS max_users,
               arg_min(storage_gb, plan_id) AS storage_gb, arg_min(support_tier, plan_id) AS support_tier
        FROM plan_catalog GROUP BY 1, 2, 3
    ) AS p ON p.product = s.product AND p.plan_name = s.plan_name AND p.billing_period = s.billing_period
)
SELECT * FROM dim_subscriptions
