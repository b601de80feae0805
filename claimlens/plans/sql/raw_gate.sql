-- uses: star
WITH c AS (
    SELECT count(*) AS row_count, count(*) FILTER (WHERE rndrng_npi IS NULL) AS null_npi_rows,
        count(*) FILTER (WHERE place_of_srvc IS NOT NULL AND place_of_srvc NOT IN ('F', 'O')) AS bad_place_rows
    FROM raw_claims
)
SELECT CAST(row_count AS BIGINT) AS row_count, CAST(null_npi_rows AS BIGINT) AS null_npi_rows,
    CAST(bad_place_rows AS BIGINT) AS bad_place_rows,
    CASE WHEN row_count < 1000 OR null_npi_rows > 0 THEN 'FAIL' WHEN bad_place_rows > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
