-- uses: star
SELECT d.year, CAST(sum(f.total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
    CAST(sum(f.beneficiary_count) AS BIGINT) AS beneficiary_count
FROM claims_star f JOIN dim_date d ON f.date_key = d.date_day GROUP BY d.year
