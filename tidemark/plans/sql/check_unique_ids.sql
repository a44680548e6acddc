-- check_unique_ids: expected result, stated in DuckDB SQL over the raw tables.
SELECT 'users' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM users WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS key_value, count(*) AS occurrences FROM users WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM subscriptions WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'usage_events' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM usage_events WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'billing_customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM billing_customers WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'billing_charges' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM billing_charges WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'billing_invoices' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM billing_invoices WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'track_events' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM track_events WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'identify_calls' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM identify_calls WHERE id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
