-- uses: star
SELECT 'raw_claims' AS table_name, coalesce(CAST(rndrng_npi AS VARCHAR), '_null_') || '|' || coalesce(CAST(hcpcs_cd AS VARCHAR), '_null_') || '|' || coalesce(CAST(place_of_srvc AS VARCHAR), '_null_') || '|' || coalesce(CAST(data_year AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_claims GROUP BY rndrng_npi, hcpcs_cd, place_of_srvc, data_year HAVING count(*) > 1
UNION ALL
SELECT 'raw_providers' AS table_name, coalesce(CAST(rndrng_npi AS VARCHAR), '_null_') || '|' || coalesce(CAST(data_year AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_providers GROUP BY rndrng_npi, data_year HAVING count(*) > 1
UNION ALL
SELECT 'raw_procedures' AS table_name, coalesce(CAST(hcpcs_cd AS VARCHAR), '_null_') || '|' || coalesce(CAST(data_year AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_procedures GROUP BY hcpcs_cd, data_year HAVING count(*) > 1
UNION ALL
SELECT 'dim_providers' AS table_name, coalesce(CAST(provider_npi AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_providers GROUP BY provider_npi HAVING count(*) > 1
UNION ALL
SELECT 'dim_procedures' AS table_name, coalesce(CAST(hcpcs_code AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_procedures GROUP BY hcpcs_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_geography' AS table_name, coalesce(CAST(state_abbr AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_geography GROUP BY state_abbr HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, coalesce(CAST(date_day AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_date GROUP BY date_day HAVING count(*) > 1
UNION ALL
SELECT 'fct_claims' AS table_name, coalesce(CAST(claim_key AS VARCHAR), '_null_') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM fct_claims GROUP BY claim_key HAVING count(*) > 1
