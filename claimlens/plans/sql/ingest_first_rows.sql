WITH first_lines AS (
    SELECT * FROM release_rows WHERE release_year = 2023
    ORDER BY source_file, file_line LIMIT 1000000
)
SELECT source_file, file_line, rndrng_npi, hcpcs_cd, place_of_srvc,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_benes), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_benes) AS DECIMAL(38,10)) END, 0) AS BIGINT) AS tot_benes,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_srvcs), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_srvcs) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS tot_srvcs,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_bene_day_srvcs), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_bene_day_srvcs) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS tot_bene_day_srvcs,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_sbmtd_chrg), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_sbmtd_chrg) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_sbmtd_chrg,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_alowd_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_alowd_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_alowd_amt,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_pymt_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_pymt_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_pymt_amt,
    TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_stdzd_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_stdzd_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_stdzd_amt,
    DATE '2025-01-02' AS load_date, CAST(release_year AS INTEGER) AS data_year
FROM first_lines
