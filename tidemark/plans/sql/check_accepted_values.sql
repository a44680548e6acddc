-- check_accepted_values: expected result, stated in DuckDB SQL over the raw tables.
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
stg_charges AS (
    SELECT id AS charge_id, customer_id, subscription_id,
           round(CAST(amount AS DOUBLE) / 100 * 100) / 100 AS amount_dollars, round(CAST(amount_refunded AS DOUBLE) / 100 * 100) / 100 AS amount_refunded_dollars,
           currency, status AS charge_status, paid AS is_paid, failure_code, failure_message,
           timezone('UTC', to_timestamp(created)) AS created_at, timezone('UTC', loaded_at) AS loaded_at
    FROM billing_charges
),
stg_invoices AS (
    SELECT id AS invoice_id, customer_id, subscription_id, status AS invoice_status, currency,
           round(CAST(amount_due AS DOUBLE) / 100 * 100) / 100 AS amount_due_dollars, round(CAST(amount_paid AS DOUBLE) / 100 * 100) / 100 AS amount_paid_dollars,
           round(CAST(amount_remaining AS DOUBLE) / 100 * 100) / 100 AS amount_remaining_dollars, round(CAST(subtotal AS DOUBLE) / 100 * 100) / 100 AS subtotal_dollars,
           round(CAST(tax AS DOUBLE) / 100 * 100) / 100 AS tax_dollars, round(CAST(total AS DOUBLE) / 100 * 100) / 100 AS total_dollars,
           timezone('UTC', to_timestamp(period_start)) AS period_start_at, timezone('UTC', to_timestamp(period_end)) AS period_end_at,
           timezone('UTC', to_timestamp(due_date)) AS due_at, timezone('UTC', to_timestamp(created)) AS created_at,
           timezone('UTC', loaded_at) AS loaded_at
    FROM billing_invoices
),
sub_events_base AS (
    SELECT subscription_id, user_id, product, plan_name, billing_period, 'new' AS event_type,
           created_at AS event_date, monthly_amount AS mrr_amount, CAST(0 AS DOUBLE) AS previous_mrr_amount,
           monthly_amount AS mrr_change
    FROM stg_subscriptions WHERE created_at IS NOT NULL
    UNION ALL
    SELECT subscription_id, user_id, product, plan_name, billing_period, 'cancel', canceled_at,
           CAST(0 AS DOUBLE), monthly_amount, -monthly_amount
    FROM stg_subscriptions WHERE canceled_at IS NOT NULL
    UNION ALL
    SELECT subscription_id, user_id, product, plan_name, billing_period, 'churn', ended_at,
           CAST(0 AS DOUBLE), monthly_amount, -monthly_amount
    FROM stg_subscriptions WHERE ended_at IS NOT NULL AND canceled_at IS NULL
),
subscription_events AS (
    SELECT md5(concat_ws('-', coalesce(CAST(subscription_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(event_type, '_dbt_utils_surrogate_key_null_'), coalesce(strftime(event_date, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(event_date) % 1000000 = 0 THEN '' ELSE '.' || strftime(event_date, '%f') END, '_dbt_utils_surrogate_key_null_'))) AS event_id,
           subscription_id, user_id, product, plan_name, billing_period, event_type, event_date,
           mrr_amount, previous_mrr_amount, mrr_change
    FROM sub_events_base
)
SELECT 'stg_users' AS table_name, 'account_status' AS column_name, CAST(account_status AS VARCHAR) AS bad_value, count(*) AS "rows" FROM stg_users WHERE account_status IS NOT NULL AND account_status NOT IN ('active', 'inactive', 'churned', 'suspended') GROUP BY 3
UNION ALL
SELECT 'stg_subscriptions' AS table_name, 'product' AS column_name, CAST(product AS VARCHAR) AS bad_value, count(*) AS "rows" FROM stg_subscriptions WHERE product IS NOT NULL AND product NOT IN ('cloudsync', 'teamchat', 'datahub') GROUP BY 3
UNION ALL
SELECT 'stg_charges' AS table_name, 'charge_status' AS column_name, CAST(charge_status AS VARCHAR) AS bad_value, count(*) AS "rows" FROM stg_charges WHERE charge_status IS NOT NULL AND charge_status NOT IN ('succeeded', 'failed', 'refunded', 'pending') GROUP BY 3
UNION ALL
SELECT 'stg_invoices' AS table_name, 'invoice_status' AS column_name, CAST(invoice_status AS VARCHAR) AS bad_value, count(*) AS "rows" FROM stg_invoices WHERE invoice_status IS NOT NULL AND invoice_status NOT IN ('paid', 'open', 'void', 'uncollectible') GROUP BY 3
UNION ALL
SELECT 'subscription_events' AS table_name, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS bad_value, count(*) AS "rows" FROM subscription_events WHERE event_type IS NOT NULL AND event_type NOT IN ('new', 'upgrade', 'downgrade', 'cancel', 'churn', 'reactivate') GROUP BY 3
