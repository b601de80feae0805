-- uses: history
SELECT rndrng_npi, hcpcs_cd, place_of_srvc, tot_benes, tot_srvcs, tot_bene_day_srvcs, avg_sbmtd_chrg,
    avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt, load_date, data_year, load_id, loaded_at
FROM state_2024_10_15
