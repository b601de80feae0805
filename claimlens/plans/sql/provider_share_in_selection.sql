-- uses: star
WITH selected AS (
    SELECT * FROM claims_star
    WHERE data_year IN (2022, 2023) AND census_region IN ('South', 'West') AND entity_type IN ('Individual')
      AND provider_class IN ('Metropolitan', 'Micropolitan')
)
SELECT provider_npi, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
    CAST(sum(total_medicare_payment) AS DOUBLE)
        / NULLIF(CAST((SELECT sum(total_medicare_payment) FROM selected) AS DOUBLE), 0) AS provider_share
FROM selected GROUP BY provider_npi
