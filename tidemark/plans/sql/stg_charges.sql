-- stg_charges: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_charges AS (
    SELECT id AS charge_id, customer_id, subscription_id,
           round(CAST(amount AS DOUBLE) / 100 * 100) / 100 AS amount_dollars, round(CAST(amount_refunded AS DOUBLE) / 100 * 100) / 100 AS amount_refunded_dollars,
           currency, status AS charge_status, paid AS is_paid, failure_code, failure_message,
           timezone('UTC', to_timestamp(created)) AS created_at, timezone('UTC', loaded_at) AS loaded_at
    FROM billing_charges
)
SELECT * FROM stg_charges
