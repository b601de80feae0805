-- uses: star, payer_months
SELECT claim_id,
    CASE WHEN service_date IS NULL THEN 'no_service_date' WHEN c.provider_npi IS NULL THEN 'no_provider'
        WHEN NOT regexp_full_match(c.provider_npi, '[0-9]{10}') THEN 'malformed_provider'
        WHEN p.provider_npi IS NULL THEN 'unknown_provider' ELSE 'accepted' END AS outcome,
    c.provider_npi, service_date, paid_amount
FROM payer_claims_now c LEFT JOIN dim_providers p ON c.provider_npi = p.provider_npi
