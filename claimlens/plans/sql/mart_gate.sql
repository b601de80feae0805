-- uses: star
WITH counts (mart, row_count, minimum) AS (
    SELECT 'fct_claims', count(*), 500000 FROM fct_claims
    UNION ALL SELECT 'dim_providers', count(*), 100000 FROM dim_providers
    UNION ALL SELECT 'dim_procedures', count(*), 1000 FROM dim_procedures
    UNION ALL SELECT 'dim_geography', count(*), 50 FROM dim_geography
    UNION ALL SELECT 'dim_date', count(*), 2192 FROM dim_date
)
SELECT mart, CAST(row_count AS BIGINT) AS row_count, CAST(minimum AS BIGINT) AS minimum,
    CASE WHEN row_count >= minimum THEN 'OK' ELSE 'LOW' END AS status
FROM counts
