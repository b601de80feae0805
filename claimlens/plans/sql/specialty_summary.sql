-- uses: star
WITH per AS (
    SELECT specialty, CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services,
        CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
    FROM claims_star GROUP BY specialty
)
SELECT specialty, total_services, total_payment, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim FROM per
