-- net_revenue_retention: expected result, stated in DuckDB SQL over the raw tables.
WITH
staged_extracts AS (
    SELECT id AS subscription_id, user_id, product, plan_name, billing_period,
           round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100 AS subscription_amount,
           CASE WHEN billing_period = 'annual' THEN round((round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100) / 12 * 100) / 100 ELSE round(CAST(amount_cents AS DOUBLE) / 100 * 100) / 100 END AS monthly_amount,
           lower(status) AS subscription_status, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at, extracted_at,
           row_number() OVER () AS capture_seq
    FROM subscription_extracts
),
applied AS (
    SELECT * FROM (
        SELECT *, max(updated_at) OVER (PARTITION BY subscription_id ORDER BY extracted_at, capture_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
        FROM staged_extracts WHERE updated_at IS NOT NULL
    ) WHERE latest_before IS NULL OR updated_at > latest_before
),
subscription_pricing_history AS (
    SELECT subscription_id, user_id, product, plan_name, billing_period, subscription_amount, monthly_amount,
           subscription_status, updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at) AS valid_to,
           md5(concat_ws('-', coalesce(CAST(subscription_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(strftime(updated_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN '' ELSE '.' || strftime(updated_at, '%f') END, '_dbt_utils_surrogate_key_null_'))) AS version_id
    FROM applied
),
versions AS (
    SELECT subscription_id, user_id, valid_from AS event_date, product,
           CASE WHEN subscription_status IN ('active', 'trial', 'past_due') THEN CAST(round(monthly_amount * 100) AS BIGINT) ELSE 0 END AS contrib
    FROM subscription_pricing_history
),
paired AS (
    SELECT *, lag(contrib) OVER w AS prev_contrib, lag(product) OVER w AS prev_product
    FROM versions WINDOW w AS (PARTITION BY subscription_id ORDER BY event_date)
),
ledger AS (
    SELECT user_id, event_date, contrib - coalesce(prev_contrib, 0) AS change_cents
    FROM paired WHERE prev_product IS NULL OR prev_product = product
    UNION ALL
    SELECT user_id, event_date, -prev_contrib FROM paired WHERE prev_product IS NOT NULL AND prev_product <> product
    UNION ALL
    SELECT user_id, event_date, contrib FROM paired WHERE prev_product IS NOT NULL AND prev_product <> product
),
changes AS (
    SELECT user_id, CAST(date_trunc('month', CAST(event_date AS DATE)) AS DATE) AS month, sum(change_cents) AS change_cents
    FROM ledger WHERE change_cents <> 0 AND user_id IS NOT NULL AND CAST(event_date AS DATE) < DATE '2026-01-01'
    GROUP BY 1, 2
),
grid AS (
    SELECT f.user_id, CAST(t.m AS DATE) AS month
    FROM (SELECT user_id, min(month) AS first_month FROM changes GROUP BY 1) AS f,
         LATERAL (SELECT * FROM range(f.first_month, DATE '2025-12-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS t(m)
),
balances AS (
    SELECT g.user_id, g.month,
           sum(coalesce(c.change_cents, 0)) OVER (PARTITION BY g.user_id ORDER BY g.month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mrr_cents
    FROM grid AS g LEFT JOIN changes AS c ON c.user_id = g.user_id AND c.month = g.month
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM balances WHERE mrr_cents > 0 GROUP BY 1),
cells AS (
    SELECT c.cohort_month, b.month, count(*) AS cohort_users, sum(b.mrr_cents) AS mrr_c
    FROM balances AS b JOIN cohorts AS c ON c.user_id = b.user_id
    WHERE b.month >= c.cohort_month
    GROUP BY 1, 2
)
SELECT x.cohort_month, x.month,
       CAST((year(x.month) - year(x.cohort_month)) * 12 + month(x.month) - month(x.cohort_month) AS BIGINT) AS months_since_start,
       CAST(x.cohort_users AS BIGINT) AS cohort_users,
       CAST(s.mrr_c AS DOUBLE) / 100 AS starting_mrr,
       CAST(x.mrr_c AS DOUBLE) / 100 AS mrr,
       CASE WHEN s.mrr_c > 0 THEN round(100 * CAST(x.mrr_c AS DOUBLE) / s.mrr_c * 100) / 100 END AS net_revenue_retention_pct
FROM cells AS x JOIN (SELECT cohort_month, mrr_c FROM cells WHERE month = cohort_month) AS s ON s.cohort_month = x.cohort_month
