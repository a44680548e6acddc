-- stg_invoices: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_invoices AS (
    SELECT id AS invoice_id, customer_id, subscription_id, status AS invoice_status, currency,
           round(CAST(amount_due AS DOUBLE) / 100 * 100) / 100 AS amount_due_dollars, round(CAST(amount_paid AS DOUBLE) / 100 * 100) / 100 AS amount_paid_dollars,
           round(CAST(amount_remaining AS DOUBLE) / 100 * 100) / 100 AS amount_remaining_dollars, round(CAST(subtotal AS DOUBLE) / 100 * 100) / 100 AS subtotal_dollars,
           round(CAST(tax AS DOUBLE) / 100 * 100) / 100 AS tax_dollars, round(CAST(total AS DOUBLE) / 100 * 100) / 100 AS total_dollars,
           timezone('UTC', to_timestamp(period_start)) AS period_start_at, timezone('UTC', to_timestamp(period_end)) AS period_end_at,
           timezone('UTC', to_timestamp(due_date)) AS due_at, timezone('UTC', to_timestamp(created)) AS created_at,
           timezone('UTC', loaded_at) AS loaded_at
    FROM billing_invoices
)
SELECT * FROM stg_invoices
