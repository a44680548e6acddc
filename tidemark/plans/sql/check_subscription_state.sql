-- check_subscription_state: expected result, stated in DuckDB SQL over the raw tables.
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
)
SELECT subscription_id, subscription_status, ended_at FROM stg_subscriptions
WHERE subscription_status = 'active' AND ended_at IS NOT NULL
