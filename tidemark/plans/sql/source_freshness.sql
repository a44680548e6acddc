-- source_freshness: expected result, stated in DuckDB SQL over the raw tables.
SELECT 'users' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM users
UNION ALL
SELECT 'subscriptions' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM subscriptions
UNION ALL
SELECT 'usage_events' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM usage_events
UNION ALL
SELECT 'subscription_extracts' AS table_name, timezone('UTC', max(extracted_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(extracted_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(extracted_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(extracted_at))) / 3600000000.0 > 48 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(extracted_at))) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM subscription_extracts
UNION ALL
SELECT 'billing_customers' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 THEN 'warn' ELSE 'pass' END AS status
FROM billing_customers
UNION ALL
SELECT 'billing_charges' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 THEN 'warn' ELSE 'pass' END AS status
FROM billing_charges
UNION ALL
SELECT 'billing_invoices' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 THEN 'warn' ELSE 'pass' END AS status
FROM billing_invoices
UNION ALL
SELECT 'track_events' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 6 THEN 'warn' ELSE 'pass' END AS status
FROM track_events
UNION ALL
SELECT 'identify_calls' AS table_name, timezone('UTC', max(loaded_at)) AS max_loaded_at, CAST((epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN max(loaded_at) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 THEN 'error' WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 6 THEN 'warn' ELSE 'pass' END AS status
FROM identify_calls
