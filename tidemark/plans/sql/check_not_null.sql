-- check_not_null: expected result, stated in DuckDB SQL over the raw tables.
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
stg_usage_events AS (
    SELECT id AS event_id, user_id, event_type, product, TRY_CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
           session_id, page_url, feature_name, duration_seconds, properties, timezone('UTC', loaded_at) AS loaded_at
    FROM usage_events
),
stg_billing_customers AS (
    SELECT id AS customer_id, lower(trim(email, ' ' || chr(160))) AS email, name AS customer_name, description AS company_name,
           currency, default_payment_method, timezone('UTC', to_timestamp(created)) AS created_at,
           livemode AS is_live, delinquent AS is_delinquent, CAST(metadata_user_id AS BIGINT) AS user_id,
           timezone('UTC', loaded_at) AS loaded_at
    FROM billing_customers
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
stg_tracks AS (
    SELECT id AS track_id, CAST(user_id AS BIGINT) AS user_id, anonymous_id, event AS event_name,
           TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, TRY_CAST(received_at AS TIMESTAMP) AS received_at,
           context_page_url, context_user_agent, context_ip, context_locale, timezone('UTC', loaded_at) AS loaded_at
    FROM track_events
),
stg_identifies AS (
    SELECT id AS identify_id, CAST(user_id AS BIGINT) AS user_id, anonymous_id,
           TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, TRY_CAST(received_at AS TIMESTAMP) AS received_at,
           lower(trim(email, ' ' || chr(160))) AS email, name AS display_name, company_name, plan AS current_plan, context_ip,
           timezone('UTC', loaded_at) AS loaded_at
    FROM identify_calls
)
SELECT 'stg_users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE user_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_users
UNION ALL
SELECT 'stg_users' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_users
UNION ALL
SELECT 'stg_users' AS table_name, 'is_active_user' AS column_name, count(*) FILTER (WHERE is_active_user IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE is_active_user IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_users
UNION ALL
SELECT 'stg_subscriptions' AS table_name, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE subscription_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_subscriptions
UNION ALL
SELECT 'stg_subscriptions' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE user_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_subscriptions
UNION ALL
SELECT 'stg_subscriptions' AS table_name, 'monthly_amount' AS column_name, count(*) FILTER (WHERE monthly_amount IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE monthly_amount IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_subscriptions
UNION ALL
SELECT 'stg_usage_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE event_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_usage_events
UNION ALL
SELECT 'stg_usage_events' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE user_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_usage_events
UNION ALL
SELECT 'stg_usage_events' AS table_name, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE event_type IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_usage_events
UNION ALL
SELECT 'stg_billing_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_billing_customers
UNION ALL
SELECT 'stg_billing_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE email IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_billing_customers
UNION ALL
SELECT 'stg_charges' AS table_name, 'charge_id' AS column_name, count(*) FILTER (WHERE charge_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE charge_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_charges
UNION ALL
SELECT 'stg_charges' AS table_name, 'amount_dollars' AS column_name, count(*) FILTER (WHERE amount_dollars IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE amount_dollars IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_charges
UNION ALL
SELECT 'stg_invoices' AS table_name, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE invoice_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_invoices
UNION ALL
SELECT 'stg_tracks' AS table_name, 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE track_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_tracks
UNION ALL
SELECT 'stg_tracks' AS table_name, 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE event_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_tracks
UNION ALL
SELECT 'stg_identifies' AS table_name, 'identify_id' AS column_name, count(*) FILTER (WHERE identify_id IS NULL) AS null_rows, CASE WHEN count(*) FILTER (WHERE identify_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM stg_identifies
