-- uses: star
SELECT census_region, CAST(count(DISTINCT provider_npi) AS BIGINT) AS total_providers
FROM claims_star GROUP BY census_region
