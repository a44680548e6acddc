-- ltv_features: expected result, stated in DuckDB SQL over the raw tables.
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
fct_revenue AS (
    SELECT r.revenue_id, r.revenue_source, r.customer_id, r.stripe_subscription_id, p.product, p.plan_name,
           r.revenue_amount, r.refund_amount, r.net_revenue, r.currency, r.status, r.is_paid, r.revenue_date
    FROM (
        SELECT charge_id AS revenue_id, 'charge' AS revenue_source, customer_id, subscription_id AS stripe_subscription_id,
               amount_dollars AS revenue_amount, amount_refunded_dollars AS refund_amount,
               CAST(CAST(round((amount_dollars) * 100) AS BIGINT) - CAST(round((amount_refunded_dollars) * 100) AS BIGINT) AS DOUBLE) / 100 AS net_revenue,
               currency, charge_status AS status, is_paid, created_at AS revenue_date
        FROM stg_charges WHERE charge_status = 'succeeded'
        UNION ALL
        SELECT invoice_id, 'invoice', customer_id, subscription_id, total_dollars, CAST(0 AS DOUBLE),
               amount_paid_dollars, currency, 'paid', true, created_at
        FROM stg_invoices WHERE invoice_status = 'paid'
    ) AS r
    LEFT JOIN (
        SELECT stripe_subscription_id, arg_min(product, subscription_id) AS product, arg_min(plan_name, subscription_id) AS plan_name
        FROM stg_subscriptions WHERE stripe_subscription_id IS NOT NULL GROUP BY 1
    ) AS p ON p.stripe_subscription_id = r.stripe_subscription_id
)
SELECT c.user_id, c.account_tier, c.company_size, c.industry, c.signup_source, c.total_subscriptions,
       c.active_subscriptions, c.current_mrr,
       CAST(DATE '2026-01-01' - CAST(c.created_at AS DATE) AS BIGINT) AS account_age_days,
       CAST(coalesce(a.total_active_days, 0) AS BIGINT) AS total_active_days,
       CAST(coalesce(a.total_events, 0) AS BIGINT) AS total_events,
       coalesce(a.avg_daily_events, CAST(0 AS DOUBLE)) AS avg_daily_events,
       CAST(coalesce(l.total_sub_events, 0) AS BIGINT) AS total_sub_events,
       CAST(coalesce(l.subscription_starts, 0) AS BIGINT) AS subscription_starts,
       CAST(coalesce(l.subscription_cancels, 0) AS BIGINT) AS subscription_cancels,
       CAST(coalesce(l.subscription_churns, 0) AS BIGINT) AS subscription_churns,
       CAST(coalesce(v.revenue_c, 0) AS DOUBLE) / 100 AS total_revenue,
       CASE WHEN DATE '2026-01-01' - CAST(c.created_at AS DATE) > 0
            THEN CAST(coalesce(v.revenue_c, 0) AS DOUBLE) / 100 / (DATE '2026-01-01' - CAST(c.created_at AS DATE)) * 365
            ELSE CAST(0 AS DOUBLE) END AS annualized_revenue
FROM dim_customers AS c
LEFT JOIN (
    SELECT user_id, count(DISTINCT activity_date) AS total_active_days, sum(event_count) AS total_events,
           avg(event_count) AS avg_daily_events
    FROM user_engagement_daily GROUP BY 1
) AS a ON a.user_id = c.user_id
LEFT JOIN (
    SELECT user_id, count(*) AS total_sub_events, count(*) FILTER (WHERE event_type = 'new') AS subscription_starts,
           count(*) FILTER (WHERE event_type = 'cancel') AS subscription_cancels,
           count(*) FILTER (WHERE event_type = 'churn') AS subscription_churns
    FROM subscription_events GROUP BY 1
) AS l ON l.user_id = c.user_id
LEFT JOIN (
    SELECT o.user_id, sum(r.net_c) AS revenue_c
    FROM (SELECT stripe_subscription_id, sum(CAST(round((net_revenue) * 100) AS BIGINT)) AS net_c FROM fct_revenue GROUP BY 1) AS r
    JOIN (SELECT DISTINCT stripe_subscription_id, user_id FROM stg_subscriptions WHERE user_id IS NOT NULL) AS o
      ON o.stripe_subscription_id = r.stripe_subscription_id
    GROUP BY 1
) AS v ON v.user_id = c.user_id
