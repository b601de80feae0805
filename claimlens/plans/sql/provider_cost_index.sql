-- uses: star
WITH priced AS (
    SELECT *, sum(total_medicare_payment) OVER w AS paid, sum(total_services) OVER w AS units
    FROM claims_star WHERE total_medicare_payment IS NOT NULL AND total_services IS NOT NULL
    WINDOW w AS (PARTITION BY hcpcs_code, data_year)
),
per AS (
    SELECT provider_npi, any_value(specialty) AS specialty,
        CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment,
        sum(CAST(total_services AS DOUBLE) * (CAST(paid AS DOUBLE) / CAST(units AS DOUBLE))) AS expected_payment
    FROM priced WHERE units <> 0 GROUP BY provider_npi
)
SELECT *, CAST(total_payment AS DOUBLE) / NULLIF(expected_payment, 0) AS cost_index FROM per
