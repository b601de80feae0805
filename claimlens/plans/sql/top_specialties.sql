-- uses: star
WITH per AS (
    SELECT specialty, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(count(DISTINCT provider_npi) AS BIGINT) AS total_providers
    FROM claims_star GROUP BY specialty
)
SELECT CAST(row_number() OVER (ORDER BY total_payment DESC NULLS LAST, specialty ASC NULLS LAST) AS INTEGER) AS rank,
    specialty, total_payment, total_providers
FROM per ORDER BY rank LIMIT 10
