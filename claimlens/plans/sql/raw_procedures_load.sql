-- uses: star
SELECT * FROM raw_procedures WHERE data_year = 2023
