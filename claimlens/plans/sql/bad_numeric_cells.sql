WITH counts AS (
    SELECT CAST(release_year AS INTEGER) AS data_year,
        count(*) FILTER (WHERE tot_benes IS NOT NULL AND NOT regexp_full_match(trim(tot_benes), '-?[0-9]+(\.[0-9]+)?')) AS tot_benes,
        count(*) FILTER (WHERE tot_srvcs IS NOT NULL AND NOT regexp_full_match(trim(tot_srvcs), '-?[0-9]+(\.[0-9]+)?')) AS tot_srvcs,
        count(*) FILTER (WHERE tot_bene_day_srvcs IS NOT NULL AND NOT regexp_full_match(trim(tot_bene_day_srvcs), '-?[0-9]+(\.[0-9]+)?')) AS tot_bene_day_srvcs,
        count(*) FILTER (WHERE avg_sbmtd_chrg IS NOT NULL AND NOT regexp_full_match(trim(avg_sbmtd_chrg), '-?[0-9]+(\.[0-9]+)?')) AS avg_sbmtd_chrg,
        count(*) FILTER (WHERE avg_mdcr_alowd_amt IS NOT NULL AND NOT regexp_full_match(trim(avg_mdcr_alowd_amt), '-?[0-9]+(\.[0-9]+)?')) AS avg_mdcr_alowd_amt,
        count(*) FILTER (WHERE avg_mdcr_pymt_amt IS NOT NULL AND NOT regexp_full_match(trim(avg_mdcr_pymt_amt), '-?[0-9]+(\.[0-9]+)?')) AS avg_mdcr_pymt_amt,
        count(*) FILTER (WHERE avg_mdcr_stdzd_amt IS NOT NULL AND NOT regexp_full_match(trim(avg_mdcr_stdzd_amt), '-?[0-9]+(\.[0-9]+)?')) AS avg_mdcr_stdzd_amt,
        count(*) FILTER (WHERE rndrng_prvdr_ruca IS NOT NULL AND NOT regexp_full_match(trim(rndrng_prvdr_ruca), '-?[0-9]+(\.[0-9]+)?')) AS rndrng_prvdr_ruca
    FROM release_rows GROUP BY release_year
)
SELECT data_year, 'tot_benes' AS column_name, CAST(tot_benes AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'tot_srvcs' AS column_name, CAST(tot_srvcs AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'tot_bene_day_srvcs' AS column_name, CAST(tot_bene_day_srvcs AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'avg_sbmtd_chrg' AS column_name, CAST(avg_sbmtd_chrg AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'avg_mdcr_alowd_amt' AS column_name, CAST(avg_mdcr_alowd_amt AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'avg_mdcr_pymt_amt' AS column_name, CAST(avg_mdcr_pymt_amt AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'avg_mdcr_stdzd_amt' AS column_name, CAST(avg_mdcr_stdzd_amt AS BIGINT) AS bad_cells FROM counts
UNION ALL
SELECT data_year, 'rndrng_prvdr_ruca' AS column_name, CAST(rndrng_prvdr_ruca AS BIGINT) AS bad_cells FROM counts
