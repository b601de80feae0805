-- uses: star
SELECT * FROM fct_claims
