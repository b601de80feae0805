-- uses: star
SELECT * FROM dim_providers
