-- uses: star
SELECT state_abbr, data_year, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
FROM fct_claims GROUP BY state_abbr, data_year
