-- uses: star
WITH per AS (
    SELECT hcpcs_description, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services,
        CAST(sum(beneficiary_count) AS BIGINT) AS beneficiary_count, min(hcpcs_category) AS hcpcs_category
    FROM claims_star GROUP BY hcpcs_description
)
SELECT CAST(row_number() OVER (ORDER BY total_payment DESC NULLS LAST, hcpcs_description ASC NULLS LAST) AS INTEGER) AS rank,
    hcpcs_description, total_payment, total_services, beneficiary_count, hcpcs_category
FROM per ORDER BY rank LIMIT 10
