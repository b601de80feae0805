-- uses: star
SELECT 'provider' AS relationship, claim_key, provider_npi AS value FROM fct_claims
WHERE provider_npi IS NOT NULL AND provider_npi NOT IN (SELECT provider_npi FROM dim_providers WHERE provider_npi IS NOT NULL)
UNION ALL
SELECT 'procedure', claim_key, hcpcs_code FROM fct_claims
WHERE hcpcs_code IS NOT NULL AND hcpcs_code NOT IN (SELECT hcpcs_code FROM dim_procedures WHERE hcpcs_code IS NOT NULL)
UNION ALL
SELECT 'state', claim_key, state_abbr FROM fct_claims
WHERE state_abbr IS NOT NULL AND state_abbr NOT IN (SELECT state_abbr FROM dim_geography WHERE state_abbr IS NOT NULL)
