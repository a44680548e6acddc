-- stg_identifies: expected result, stated in DuckDB SQL over the raw tables.
WITH
stg_identifies AS (
    SELECT id AS identify_id, CAST(user_id AS BIGINT) AS user_id, anonymous_id,
           TRY_CAST("timestamp" AS TIMESTAMP) AS event_timestamp, TRY_CAST(received_at AS TIMESTAMP) AS received_at,
           lower(trim(email, ' ' || chr(160))) AS email, name AS display_name, company_name, plan AS current_plan, context_ip,
           timezone('UTC', loaded_at) AS loaded_at
    FROM identify_calls
)
SELECT * FROM stg_identifies
