-- won_deals_vs_mrr: expected result, stated in DuckDB SQL over the raw tables.
WITH
accounts AS (SELECT id, lower(trim(name, ' ' || chr(160))) AS company FROM crm_accounts WHERE is_deleted = false),
won AS (
    SELECT company, count(*) AS deals, sum(coalesce(amount, 0)) AS amount
    FROM accounts JOIN crm_opportunities o ON o.account_id = accounts.id AND o.is_won GROUP BY ALL
),
people AS (
    SELECT id, lower(trim(company_name, ' ' || chr(160))) AS company
    FROM users WHERE deleted_at IS NULL AND NOT coalesce(is_test_user, false)
),
paying AS (
    SELECT company, sum(CASE WHEN billing_period = 'annual' THEN round(amount_cents / 12.0) ELSE amount_cents END) AS mrr
    FROM people JOIN subscriptions s ON s.user_id = people.id AND s.deleted_at IS NULL AND lower(s.status) IN ('active', 'trial', 'past_due')
    GROUP BY ALL
),
companies AS (SELECT company, count(*) AS accounts FROM accounts GROUP BY ALL)
SELECT company, accounts, coalesce(deals, 0) AS won_deals, coalesce(won.amount, 0) AS won_amount,
       (SELECT count(*) FROM people p WHERE p.company = companies.company) AS users, coalesce(mrr, 0) / 100.0 AS current_mrr,
       CASE WHEN deals > 0 AND mrr > 0 THEN 'won_and_paying' WHEN deals > 0 THEN 'won_not_paying'
            WHEN mrr > 0 THEN 'paying_not_won' ELSE 'neither' END AS finding
FROM companies LEFT JOIN won USING (company) LEFT JOIN paying USING (company)
