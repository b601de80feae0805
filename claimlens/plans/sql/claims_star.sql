-- uses: star
SELECT * FROM claims_star
