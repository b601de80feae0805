-- uses: star
WITH per AS (
    SELECT hcpcs_code, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services
    FROM fct_claims GROUP BY hcpcs_code
)
SELECT hcpcs_code, total_payment, total_services, CAST(total_payment AS DOUBLE) / NULLIF(CAST(total_services AS DOUBLE), 0) AS avg_cost_per_claim FROM per
