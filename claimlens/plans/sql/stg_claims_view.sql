-- uses: star
SELECT * FROM stg_claims
