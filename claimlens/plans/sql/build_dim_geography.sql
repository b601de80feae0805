-- uses: star
SELECT * FROM dim_geography
