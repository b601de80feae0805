-- uses: star
SELECT * FROM raw_providers WHERE data_year = 2023
