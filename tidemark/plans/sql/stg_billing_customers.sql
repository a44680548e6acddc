-- stg_billing_customers: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_billing_customers AS (
    SELECT id AS customer_id, lower(trim(email, ' ' || chr(160))) AS email, name AS customer_name, description AS company_name,
           currency, default_payment_method, timezone('UTC', to_timestamp(created)) AS created_at,
           livemode AS is_live, delinquent AS is_delinquent, CAST(metadata_user_id AS BIGINT) AS user_id,
           timezone('UTC', loaded_at) AS loaded_at
    FROM billing_customers
)
SELECT * FROM stg_billing_customers
