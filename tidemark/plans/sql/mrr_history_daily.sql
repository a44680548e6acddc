-- mrr_history_daily: expected result, stated in DuckDB SQL over the raw tables.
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
    SELECT subscription_id, valid_from AS event_date, product,
           CASE WHEN subscription_status IN ('active', 'trial', 'past_due') THEN CAST(round(monthly_amount * 100) AS BIGINT) ELSE 0 END AS contrib
    FROM subscription_pricing_history
),
paired AS (
    SELECT *, lag(contrib) OVER w AS prev_contrib, lag(product) OVER w AS prev_product
    FROM versions WINDOW w AS (PARTITION BY subscription_id ORDER BY event_date)
),
ledger AS (
    SELECT event_date, product,
           CASE WHEN prev_contrib IS NULL THEN 'new'
                WHEN prev_contrib = 0 AND contrib > 0 THEN 'reactivate'
                WHEN prev_contrib > 0 AND contrib = 0 THEN 'churn'
                WHEN contrib - prev_contrib > 0 THEN 'upgrade' ELSE 'downgrade' END AS event_type,
           contrib - coalesce(prev_contrib, 0) AS change_cents
    FROM paired WHERE prev_product IS NULL OR prev_product = product
    UNION ALL
    SELECT event_date, prev_product, 'churn', -prev_contrib FROM paired WHERE prev_product IS NOT NULL AND prev_product <> product
    UNION ALL
    SELECT event_date, product, 'new', contrib FROM paired WHERE prev_product IS NOT NULL AND prev_product <> product
),
moves AS (SELECT * FROM ledger WHERE change_cents <> 0),
grid AS (
    SELECT CAST(t.d AS DATE) AS date_day, p.product
    FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS t(d)
    CROSS JOIN (SELECT DISTINCT product FROM moves) AS p
),
per_day AS (
    SELECT CAST(event_date AS DATE) AS date_day, product,
           sum(CASE WHEN event_type = 'new' THEN change_cents ELSE 0 END) AS new_c,
           sum(CASE WHEN event_type = 'reactivate' THEN change_cents ELSE 0 END) AS reactivation_c,
           sum(CASE WHEN event_type = 'upgrade' THEN change_cents ELSE 0 END) AS expansion_c,
           sum(CASE WHEN event_type = 'downgrade' THEN change_cents ELSE 0 END) AS contraction_c,
           sum(CASE WHEN event_type = 'churn' THEN change_cents ELSE 0 END) AS churned_c,
           sum(change_cents) AS net_c, count(*) AS n
    FROM moves WHERE CAST(event_date AS DATE) >= DATE '2024-01-01' AND CAST(event_date AS DATE) < DATE '2026-01-01'
    GROUP BY 1, 2
),
opening AS (
    SELECT product, sum(change_cents) AS open_c FROM moves WHERE CAST(event_date AS DATE) < DATE '2024-01-01' GROUP BY 1
)
SELECT g.date_day, g.product,
       CAST(coalesce(d.new_c, 0) AS DOUBLE) / 100 AS new_mrr,
       CAST(coalesce(d.reactivation_c, 0) AS DOUBLE) / 100 AS reactivation_mrr,
       CAST(coalesce(d.expansion_c, 0) AS DOUBLE) / 100 AS expansion_mrr,
       CAST(coalesce(d.contraction_c, 0) AS DOUBLE) / 100 AS contraction_mrr,
       CAST(coalesce(d.churned_c, 0) AS DOUBLE) / 100 AS churned_mrr,
       CAST(coalesce(d.net_c, 0) AS DOUBLE) / 100 AS net_mrr_change,
       CAST(coalesce(d.n, 0) AS BIGINT) AS event_count,
       CAST(coalesce(o.open_c, 0) + sum(coalesce(d.net_c, 0)) OVER (PARTITION BY g.product ORDER BY g.date_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS cumulative_mrr
FROM grid AS g
LEFT JOIN per_day AS d ON d.date_day = g.date_day AND d.product = g.product
LEFT JOIN opening AS o ON o.product = g.product
