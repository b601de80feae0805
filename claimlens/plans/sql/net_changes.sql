WITH kept AS (
    SELECT * FROM claim_changes WHERE NOT (_action = 'DELETE' AND _is_update)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY _commit_version, rndrng_npi, hcpcs_cd, place_of_srvc, data_year ORDER BY _seq DESC) AS rn
    FROM kept
)
SELECT r._commit_version AS commit_version, r.rndrng_npi AS provider_npi, r.hcpcs_cd AS hcpcs_code,
    r.place_of_srvc AS place_of_service, r.data_year, r._action AS action,
    r._is_update OR (r._action = 'INSERT' AND EXISTS (
        SELECT 1 FROM claim_changes d
        WHERE d._action = 'DELETE' AND d._commit_version = r._commit_version AND d._seq < r._seq
          AND d.rndrng_npi IS NOT DISTINCT FROM r.rndrng_npi AND d.hcpcs_cd IS NOT DISTINCT FROM r.hcpcs_cd
          AND d.place_of_srvc IS NOT DISTINCT FROM r.place_of_srvc AND d.data_year IS NOT DISTINCT FROM r.data_year
    )) AS is_update,
    r.tot_benes AS beneficiary_count, r.tot_srvcs AS total_services, r.tot_bene_day_srvcs AS beneficiary_day_svcs,
    r.avg_sbmtd_chrg AS avg_submitted_charge, r.avg_mdcr_alowd_amt AS avg_medicare_allowed,
    r.avg_mdcr_pymt_amt AS avg_medicare_payment, r.avg_mdcr_stdzd_amt AS avg_medicare_stdz, r.load_date
FROM ranked r WHERE rn = 1
