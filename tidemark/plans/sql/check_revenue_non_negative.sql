-- check_revenue_non_negative: expected result, stated in DuckDB SQL over the raw tables.
WITH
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
SELECT revenue_id, revenue_source, net_revenue FROM fct_revenue WHERE status = 'succeeded' AND net_revenue < 0
