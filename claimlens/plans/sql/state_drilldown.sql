-- uses: star
WITH per AS (
    SELECT provider_npi, CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services,
        CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
    FROM claims_star WHERE state_abbr = 'CA' GROUP BY provider_npi
)
SELECT per.provider_npi, p.provider_name, p.specialty, p.city, total_services, total_payment, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim
FROM per LEFT JOIN dim_providers p ON per.provider_npi = p.provider_npi
