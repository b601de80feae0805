-- uses: star
SELECT census_region, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
    CAST(count(DISTINCT provider_npi) AS BIGINT) AS total_providers
FROM claims_star WHERE census_region IS DISTINCT FROM 'Territory / Other' GROUP BY census_region
