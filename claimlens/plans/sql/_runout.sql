-- Claims and payments of each service month by months since then.
dated AS (
    SELECT claim_id, CAST(date_trunc('month', arg_min_null(service_date, loaded_at)) AS DATE) AS service_month
    FROM payer_claims GROUP BY claim_id
),
lags AS (
    SELECT service_month, CAST(unnest(range(0, 1 + date_diff('month', service_month, (SELECT max(loaded_at) FROM payer_claims)))) AS INTEGER) AS lag_months
    FROM (SELECT DISTINCT service_month FROM dated WHERE service_month IS NOT NULL)
),
seen AS (
    SELECT service_month, lag_months, claim_id, arg_max_null(paid_amount, loaded_at) AS paid
    FROM lags JOIN dated USING (service_month) JOIN payer_claims USING (claim_id)
    WHERE loaded_at < service_month + to_months(lag_months + 1)
    GROUP BY ALL
),
runout AS (
    SELECT service_month, lag_months, count(claim_id) AS claims_to_date, CAST(sum(paid) AS DECIMAL(38,2)) AS paid_to_date
    FROM lags LEFT JOIN seen USING (service_month, lag_months) GROUP BY ALL
)
