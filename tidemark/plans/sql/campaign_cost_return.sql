-- campaign_cost_return: expected result, stated in DuckDB SQL over the raw tables.
WITH
spent AS (
    SELECT utm_campaign, CAST(date_trunc('month', spend_month) AS DATE) AS month, currency, sum(spend_cents) AS spend
    FROM marketing_spend GROUP BY ALL
),
cohort AS (
    SELECT id, utm_campaign, CAST(date_trunc('month', TRY_CAST(created_at AS TIMESTAMP)) AS DATE) AS month
    FROM users WHERE deleted_at IS NULL AND NOT coalesce(is_test_user, false)
),
subs AS (SELECT * FROM subscriptions WHERE deleted_at IS NULL),
acquired AS (
    SELECT utm_campaign, month, count(*) AS users, count(*) FILTER (id IN (SELECT user_id FROM subs)) AS customers
    FROM cohort GROUP BY ALL
),
billed AS (
    SELECT DISTINCT utm_campaign, month, stripe_subscription_id FROM cohort JOIN subs ON subs.user_id = cohort.id
),
revenue AS (
    SELECT utm_campaign, month, currency, sum(amount - amount_refunded) AS net
    FROM billed JOIN billing_charges c ON c.subscription_id = stripe_subscription_id AND c.status = 'succeeded' GROUP BY ALL
)
SELECT utm_campaign, month, currency, spend / 100.0 AS spend, coalesce(users, 0) AS users_acquired, coalesce(customers, 0) AS customers_acquired,
       CASE WHEN customers > 0 THEN spend / 100.0 / customers END AS acquisition_cost, coalesce(net, 0) / 100.0 AS net_revenue,
       CASE WHEN spend > 0 THEN 100.0 * (coalesce(net, 0) - spend) / spend END AS return_pct
FROM spent LEFT JOIN acquired USING (utm_campaign, month) LEFT JOIN revenue USING (utm_campaign, month, currency)
