WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at) AS rn FROM payer_claims
),
lasts AS (
    SELECT claim_id, claim_status, paid_amount, loaded_at,
        row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) AS rn
    FROM payer_claims
)
SELECT f.claim_id, f.member_id, f.provider_npi, f.service_date, f.icd10_primary, f.billed_amount, f.allowed_amount,
    l.paid_amount, l.claim_status, f.source_file_name, l.loaded_at
FROM firsts f JOIN lasts l ON f.claim_id = l.claim_id AND l.rn = 1
WHERE f.rn = 1
