-- Payer claims as they stand now and their monthly mart; follows the star schema fragment.
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at) AS rn FROM payer_claims
),
lasts AS (
    SELECT claim_id, claim_status, paid_amount, loaded_at,
        row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) AS rn
    FROM payer_claims
),
payer_claims_now AS (
    SELECT f.claim_id, f.member_id, f.provider_npi, f.service_date, f.icd10_primary, f.billed_amount, f.allowed_amount,
        l.paid_amount, l.claim_status, f.source_file_name, l.loaded_at
    FROM firsts f JOIN lasts l ON f.claim_id = l.claim_id AND l.rn = 1
    WHERE f.rn = 1
),
payer_months AS (
    SELECT c.provider_npi, CAST(date_trunc('month', service_date) AS DATE) AS service_month, any_value(p.state_abbr) AS state_abbr,
        count(*) AS claim_count, count(DISTINCT member_id) AS member_count,
        CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_paid
    FROM payer_claims_now c LEFT JOIN dim_providers p ON p.provider_npi = c.provider_npi
    GROUP BY 1, 2
)
