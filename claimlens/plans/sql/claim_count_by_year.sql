-- uses: star
SELECT data_year, CAST(count(DISTINCT claim_key) AS BIGINT) AS claim_count FROM fct_claims GROUP BY data_year
