-- uses: star
WITH per AS (
    SELECT specialty, hcpcs_code, census_region, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        CAST(sum(total_services) AS DECIMAL(38,2)) AS total_services
    FROM claims_star GROUP BY specialty, hcpcs_code, census_region
)
SELECT CAST(row_number() OVER (ORDER BY total_payment DESC NULLS LAST, specialty ASC NULLS LAST,
        per.hcpcs_code ASC NULLS LAST, census_region ASC NULLS LAST) AS INTEGER) AS rank,
    specialty, per.hcpcs_code, d.hcpcs_description, census_region, total_payment, total_services
FROM per LEFT JOIN dim_procedures d ON per.hcpcs_code = d.hcpcs_code ORDER BY rank LIMIT 20
