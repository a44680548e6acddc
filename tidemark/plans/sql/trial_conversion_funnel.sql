-- trial_conversion_funnel: expected result, stated in DuckDB SQL over the raw tables.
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
starts AS (
    SELECT subscription_id, min(valid_from) AS trial_start
    FROM subscription_pricing_history WHERE subscription_status = 'trial' GROUP BY 1
),
per_sub AS (
    SELECT s.subscription_id, s.trial_start,
           min(h.product) FILTER (WHERE h.valid_from = s.trial_start) AS product,
           min(h.valid_from) FILTER (WHERE h.valid_from > s.trial_start AND h.subscription_status IN ('active', 'past_due')) AS paid_at,
           min(h.valid_from) FILTER (WHERE h.valid_from > s.trial_start AND h.subscription_status IN ('canceled', 'expired')) AS lost_at
    FROM starts AS s JOIN subscription_pricing_history AS h ON h.subscription_id = s.subscription_id
    GROUP BY 1, 2
),
outcomes AS (
    SELECT *, paid_at IS NOT NULL AND (lost_at IS NULL OR paid_at < lost_at) AS converted FROM per_sub
)
SELECT product, CAST(date_trunc('month', CAST(trial_start AS DATE)) AS DATE) AS trial_month,
       count(*) AS trials_started,
       count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE NOT converted AND lost_at IS NOT NULL) AS lost,
       count(*) FILTER (WHERE NOT converted AND lost_at IS NULL) AS in_trial,
       round(100 * CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) * 100) / 100 AS conversion_rate_pct,
       round(avg(CASE WHEN converted THEN (epoch_us(paid_at) - epoch_us(trial_start)) / 86400000000.0 END) * 10) / 10 AS avg_days_to_convert
FROM outcomes GROUP BY 1, 2
