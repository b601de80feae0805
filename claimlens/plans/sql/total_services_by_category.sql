-- uses: star
SELECT hcpcs_category, CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services
FROM claims_star GROUP BY hcpcs_category
