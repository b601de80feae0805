-- uses: star
SELECT * FROM dim_procedures
