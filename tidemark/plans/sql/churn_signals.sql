-- churn_signals: expected result, stated in DuckDB SQL over the raw tables.
WITH
uses AS (SELECT user_id, product, CAST(TRY_CAST(event_timestamp AS TIMESTAMP) AS DATE) AS day FROM usage_events),
usage AS (
    SELECT user_id, product, count(*) FILTER (day >= DATE '2025-12-02') AS recent,
           count(*) FILTER (day >= DATE '2025-11-02' AND day < DATE '2025-12-02') AS earlier,
           count(DISTINCT day) FILTER (day >= DATE '2025-12-02') AS days, max(day) AS last_day
    FROM uses WHERE day < DATE '2026-01-01' GROUP BY ALL
),
failed AS (
    SELECT subscription_id, count(*) AS n FROM billing_charges
    WHERE status = 'failed' AND created >= epoch(TIMESTAMP '2025-12-02') AND created < epoch(TIMESTAMP '2026-01-01') GROUP BY ALL
)
SELECT s.id AS subscription_id, s.user_id, s.product,
       CASE WHEN billing_period = 'annual' THEN round(amount_cents / 12.0) ELSE amount_cents END / 100.0 AS monthly_amount,
       coalesce(recent, 0) AS events_recent, coalesce(earlier, 0) AS events_earlier,
       CASE WHEN earlier > 0 THEN 100.0 * (recent - earlier) / earlier END AS usage_change_pct,
       coalesce(days, 0) AS active_days_recent, last_day AS last_used_date, coalesce(f.n, 0) AS failed_charges_recent
FROM subscriptions s LEFT JOIN usage u ON u.user_id = s.user_id AND u.product = s.product
LEFT JOIN failed f ON f.subscription_id = s.stripe_subscription_id
WHERE s.deleted_at IS NULL AND lower(s.status) IN ('active', 'trial', 'past_due')
