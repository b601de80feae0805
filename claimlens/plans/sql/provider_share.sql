-- uses: star
SELECT provider_npi, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
    CAST(sum(total_medicare_payment) AS DOUBLE)
        / NULLIF(CAST((SELECT sum(total_medicare_payment) FROM fct_claims) AS DOUBLE), 0) AS provider_share
FROM fct_claims GROUP BY provider_npi
