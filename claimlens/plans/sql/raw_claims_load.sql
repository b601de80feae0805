-- uses: star
SELECT * FROM raw_claims WHERE data_year = 2023
