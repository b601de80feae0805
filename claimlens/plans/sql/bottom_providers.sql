-- uses: star
WITH per AS (
    SELECT provider_npi, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services
    FROM claims_star GROUP BY provider_npi
),
shaped AS (
    SELECT per.provider_npi, p.provider_name, p.specialty, total_payment, total_services, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim,
        CAST(total_payment AS DOUBLE)
            / NULLIF(CAST((SELECT sum(total_medicare_payment) FROM claims_star) AS DOUBLE), 0) AS provider_share
    FROM per LEFT JOIN dim_providers p ON per.provider_npi = p.provider_npi
)
SELECT CAST(row_number() OVER (ORDER BY total_payment ASC NULLS LAST, provider_npi) AS INTEGER) AS rank,
    provider_npi, provider_name, specialty, total_payment, total_services, avg_cost_per_claim, provider_share
FROM shaped ORDER BY rank LIMIT 10
