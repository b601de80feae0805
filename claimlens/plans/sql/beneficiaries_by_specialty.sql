-- uses: star
SELECT specialty, CAST(sum(beneficiary_count) AS BIGINT) AS beneficiary_count
FROM claims_star GROUP BY specialty
