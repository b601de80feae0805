-- uses: star
WITH per AS (
    SELECT specialty, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services,
        CAST(count(DISTINCT provider_npi) AS BIGINT) AS total_providers
    FROM claims_star
    WHERE data_year IN (2022, 2023) AND census_region IN ('South', 'West') AND entity_type IN ('Individual')
      AND provider_class IN ('Metropolitan', 'Micropolitan')
    GROUP BY specialty
)
SELECT specialty, total_payment, total_services, total_providers, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim FROM per
