WITH hours AS (
    SELECT claim_id, date_trunc('hour', loaded_at) AS run_hour, count(*) AS n, coalesce(arg_max_null(paid_amount, loaded_at), 0) AS paid FROM payer_claims GROUP BY ALL
),
changes AS (
    SELECT *, row_number() OVER w = 1 AS is_new, paid - coalesce(lag(paid) OVER w, 0) AS change FROM hours WINDOW w AS (PARTITION BY claim_id ORDER BY run_hour)
)
SELECT CAST(run_hour AS TIMESTAMP) AS run_hour, CAST(sum(n) AS BIGINT) AS rows_landed, count(*) FILTER (is_new) AS claims_inserted,
    count(*) FILTER (NOT is_new) AS claims_updated, CAST(sum(change) AS DECIMAL(38,2)) AS paid_change
FROM changes GROUP BY 1
