-- uses: star
SELECT 'dim_providers' AS mart, CAST(count(*) AS BIGINT) AS rows_written FROM dim_providers
UNION ALL SELECT 'dim_procedures', count(*) FROM dim_procedures
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fct_claims', count(*) FROM fct_claims WHERE data_year = 2023
