-- revenue_recognition: expected result, stated day by day in DuckDB SQL over the raw tables.
WITH
plans AS (
    SELECT stripe_subscription_id, arg_min(product, id) AS product FROM subscriptions WHERE deleted_at IS NULL GROUP BY 1
),
paid AS (
    SELECT i.id, p.product, i.currency, i.amount_paid / 100.0 AS amount, CAST(make_timestamp(i.period_start * 1000000) AS DATE) AS first_day,
           greatest(CAST(make_timestamp(i.period_end * 1000000) AS DATE) - 1, CAST(make_timestamp(i.period_start * 1000000) AS DATE)) AS last_day
    FROM billing_invoices i LEFT JOIN plans p ON p.stripe_subscription_id = i.subscription_id WHERE i.status = 'paid'
),
days AS (
    SELECT product, currency, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day,
           amount / (last_day - first_day + 1) AS share
    FROM paid
),
by_start AS (
    SELECT product, currency, date_trunc('month', first_day) AS started, date_trunc('month', day) AS earned, sum(share) AS share
    FROM days GROUP BY ALL
),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
pairs AS (SELECT DISTINCT product, currency FROM paid)
SELECT m.month, p.product, p.currency, coalesce(sum(share) FILTER (earned = m.month), 0) AS recognized_revenue,
       coalesce(sum(share) FILTER (earned > m.month AND started <= m.month), 0) AS deferred_revenue
FROM months m CROSS JOIN pairs p
LEFT JOIN by_start d ON d.product IS NOT DISTINCT FROM p.product AND d.currency = p.currency
GROUP BY ALL
