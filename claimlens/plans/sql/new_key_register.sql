WITH keyed AS (
    SELECT 'provider' AS key_type, rndrng_npi AS key_value, rndrng_prvdr_last_org_name AS label, release_year, source_file, file_line FROM release_rows
    UNION ALL
    SELECT 'procedure', hcpcs_cd, hcpcs_desc, release_year, source_file, file_line FROM release_rows
)
SELECT key_type, key_value, label, release_year AS first_year, source_file, file_line
FROM keyed
QUALIFY row_number() OVER (PARTITION BY key_type, key_value ORDER BY release_year, source_file, file_line) = 1
