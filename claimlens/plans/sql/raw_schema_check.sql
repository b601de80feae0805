-- uses: star
SELECT 'claims' AS table_name, 'rndrng_npi' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE rndrng_npi IS NULL) AS BIGINT) AS failing_rows FROM raw_claims
UNION ALL
SELECT 'claims' AS table_name, 'hcpcs_cd' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE hcpcs_cd IS NULL) AS BIGINT) AS failing_rows FROM raw_claims
UNION ALL
SELECT 'claims' AS table_name, 'load_date' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE load_date IS NULL) AS BIGINT) AS failing_rows FROM raw_claims
UNION ALL
SELECT 'claims' AS table_name, 'data_year' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE data_year IS NULL) AS BIGINT) AS failing_rows FROM raw_claims
UNION ALL
SELECT 'claims', 'rndrng_npi', 'max_length', 10, CAST(count(*) FILTER (WHERE length(rndrng_npi) > 10) AS BIGINT) FROM raw_claims
UNION ALL
SELECT 'claims', 'hcpcs_cd', 'max_length', 5, CAST(count(*) FILTER (WHERE length(hcpcs_cd) > 5) AS BIGINT) FROM raw_claims
UNION ALL
SELECT 'claims', 'place_of_srvc', 'max_length', 1, CAST(count(*) FILTER (WHERE length(place_of_srvc) > 1) AS BIGINT) FROM raw_claims
UNION ALL
SELECT 'providers' AS table_name, 'rndrng_npi' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE rndrng_npi IS NULL) AS BIGINT) AS failing_rows FROM raw_providers
UNION ALL
SELECT 'providers' AS table_name, 'load_date' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE load_date IS NULL) AS BIGINT) AS failing_rows FROM raw_providers
UNION ALL
SELECT 'providers' AS table_name, 'data_year' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE data_year IS NULL) AS BIGINT) AS failing_rows FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_npi', 'max_length', 10, CAST(count(*) FILTER (WHERE length(rndrng_npi) > 10) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_last_org_name', 'max_length', 70, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_last_org_name) > 70) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_first_name', 'max_length', 20, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_first_name) > 20) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_mi', 'max_length', 1, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_mi) > 1) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_crdntls', 'max_length', 20, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_crdntls) > 20) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_gndr', 'max_length', 1, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_gndr) > 1) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_ent_cd', 'max_length', 1, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_ent_cd) > 1) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_st1', 'max_length', 55, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_st1) > 55) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_st2', 'max_length', 55, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_st2) > 55) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_city', 'max_length', 40, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_city) > 40) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_state_abrvtn', 'max_length', 2, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_state_abrvtn) > 2) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_state_fips', 'max_length', 2, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_state_fips) > 2) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_zip5', 'max_length', 5, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_zip5) > 5) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_ruca_desc', 'max_length', 100, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_ruca_desc) > 100) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_cntry', 'max_length', 40, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_cntry) > 40) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_type', 'max_length', 55, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_type) > 55) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'providers', 'rndrng_prvdr_mdcr_prtcptg_ind', 'max_length', 1, CAST(count(*) FILTER (WHERE length(rndrng_prvdr_mdcr_prtcptg_ind) > 1) AS BIGINT) FROM raw_providers
UNION ALL
SELECT 'procedures' AS table_name, 'hcpcs_cd' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE hcpcs_cd IS NULL) AS BIGINT) AS failing_rows FROM raw_procedures
UNION ALL
SELECT 'procedures' AS table_name, 'load_date' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE load_date IS NULL) AS BIGINT) AS failing_rows FROM raw_procedures
UNION ALL
SELECT 'procedures' AS table_name, 'data_year' AS column_name, 'not_null' AS check_name, CAST(NULL AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE data_year IS NULL) AS BIGINT) AS failing_rows FROM raw_procedures
UNION ALL
SELECT 'procedures', 'hcpcs_cd', 'max_length', 5, CAST(count(*) FILTER (WHERE length(hcpcs_cd) > 5) AS BIGINT) FROM raw_procedures
UNION ALL
SELECT 'procedures', 'hcpcs_desc', 'max_length', 256, CAST(count(*) FILTER (WHERE length(hcpcs_desc) > 256) AS BIGINT) FROM raw_procedures
UNION ALL
SELECT 'procedures', 'hcpcs_drug_ind', 'max_length', 1, CAST(count(*) FILTER (WHERE length(hcpcs_drug_ind) > 1) AS BIGINT) FROM raw_procedures
