-- uses: star
WITH per AS (
    SELECT provider_npi, hcpcs_code, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services
    FROM claims_star GROUP BY provider_npi, hcpcs_code
)
SELECT provider_npi, hcpcs_code, total_payment, total_services, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim
FROM per ORDER BY total_payment DESC NULLS LAST, provider_npi, hcpcs_code LIMIT 10000
