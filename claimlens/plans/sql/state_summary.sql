-- uses: star
WITH per_state AS (
    SELECT state_abbr, count(DISTINCT provider_npi) AS total_providers,
        CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment, sum(total_services) AS total_services
    FROM claims_star WHERE state_abbr IS NOT NULL GROUP BY state_abbr
)
SELECT s.state_abbr, g.state_name, g.census_region, g.urban_rural_classification,
    CAST(s.total_providers AS BIGINT) AS total_providers, s.total_payment, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim,
    CAST(total_payment AS DOUBLE) / NULLIF(CAST((SELECT sum(total_payment) FROM per_state) AS DOUBLE), 0) AS payment_share
FROM per_state s LEFT JOIN dim_geography g ON s.state_abbr = g.state_abbr
