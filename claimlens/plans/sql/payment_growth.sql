-- uses: star
WITH per AS (
    SELECT state_abbr, data_year, CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
    FROM fct_claims GROUP BY state_abbr, data_year
)
SELECT a.state_abbr, a.data_year, a.total_payment, b.total_payment AS prior_payment,
    CASE WHEN b.total_payment <> 0
         THEN CAST(a.total_payment - b.total_payment AS DOUBLE) / CAST(b.total_payment AS DOUBLE) END AS yoy_growth
FROM per a LEFT JOIN per b ON a.state_abbr IS NOT DISTINCT FROM b.state_abbr AND b.data_year = a.data_year - 1
