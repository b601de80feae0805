-- uses: star
SELECT * FROM stg_providers
