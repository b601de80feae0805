-- uses: star
WITH c AS (
    SELECT CAST(sum(total_medicare_payment) FILTER (WHERE data_year = 2023) AS DECIMAL(38,2)) AS ytd_payment,
        CAST(sum(total_medicare_payment) FILTER (WHERE data_year = 2022) AS DECIMAL(38,2)) AS prior_payment,
        CAST(count(DISTINCT provider_npi) FILTER (WHERE data_year = 2023) AS BIGINT) AS total_providers
    FROM claims_star
)
SELECT 2023 AS year, ytd_payment, prior_payment,
    CASE WHEN prior_payment <> 0 THEN CAST(ytd_payment - prior_payment AS DOUBLE) / CAST(prior_payment AS DOUBLE) END
        AS yoy_growth,
    total_providers
FROM c
