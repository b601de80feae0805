SELECT claim_id, member_id, provider_npi, service_date, icd10_primary, billed_amount, allowed_amount, paid_amount,
    claim_status, source_file_name, loaded_at
FROM payer_claims
