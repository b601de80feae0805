-- uses: star
SELECT * FROM stg_procedures
