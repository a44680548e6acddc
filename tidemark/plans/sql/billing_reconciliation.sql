-- billing_reconciliation: expected result, stated in DuckDB SQL over the raw tables.
WITH
belongs AS (
    SELECT c.id, c.subscription_id, c.currency, c.amount - c.amount_refunded AS net,
           (SELECT i.id FROM billing_invoices i
            WHERE i.status = 'paid' AND i.subscription_id = c.subscription_id AND i.currency = c.currency
              AND i.period_start <= c.created AND c.created < i.period_end
            ORDER BY i.period_start DESC, i.id LIMIT 1) AS invoice_id
    FROM billing_charges c WHERE c.status = 'succeeded'
),
sides AS (
    SELECT 'invoice' AS record_source, i.id AS record_id, i.subscription_id, i.currency, count(b.id) AS charges,
           i.amount_paid AS invoiced, coalesce(sum(b.net), 0) AS charged
    FROM billing_invoices i LEFT JOIN belongs b ON b.invoice_id = i.id
    WHERE i.status = 'paid' GROUP BY ALL
    UNION ALL
    SELECT 'charge', id, subscription_id, currency, 1, 0, net FROM belongs WHERE invoice_id IS NULL
)
SELECT record_source, record_id, subscription_id, currency, charges, invoiced / 100.0 AS invoiced, charged / 100.0 AS charged,
       (invoiced - charged) / 100.0 AS difference,
       CASE WHEN record_source = 'charge' THEN 'no_invoice' WHEN charges = 0 THEN 'no_charge'
            WHEN invoiced = charged THEN 'equal' ELSE 'different' END AS result
FROM sides
