-- check_value_ranges: expected result, stated in DuckDB SQL over the raw tables.
WITH
amounts AS (
    SELECT id AS subscription_id, user_id, lower(status) IN ('active', 'trial', 'past_due') AS is_active,
           CASE WHEN billing_period = 'annual' THEN round(CAST(amount_cents AS DOUBLE) / 12) ELSE CAST(amount_cents AS DOUBLE) END AS monthly_c
    FROM subscriptions
    WHERE deleted_at IS NULL
),
customers AS (
    SELECT u.id AS user_id, coalesce(t.mrr_c, 0) / 100 AS current_mrr
    FROM users AS u
    LEFT JOIN (SELECT CAST(metadata_user_id AS BIGINT) AS user_id FROM billing_customers) AS b ON b.user_id = u.id
    LEFT JOIN (SELECT user_id, sum(monthly_c) FILTER (WHERE is_active) AS mrr_c FROM amounts GROUP BY 1) AS t ON t.user_id = u.id
    WHERE u.deleted_at IS NULL AND NOT coalesce(u.is_test_user, false)
)
SELECT 'dim_customers' AS table_name, user_id AS row_id, current_mrr AS value FROM customers
WHERE NOT (current_mrr BETWEEN 0 AND 100000)
UNION ALL
SELECT 'dim_subscriptions', subscription_id, monthly_c / 100 FROM amounts
WHERE NOT (monthly_c / 100 BETWEEN 0 AND 5000)
