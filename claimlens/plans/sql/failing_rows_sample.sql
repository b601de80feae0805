-- uses: star
SELECT rndrng_npi, hcpcs_cd, data_year, place_of_srvc, avg_mdcr_pymt_amt FROM raw_claims
WHERE avg_mdcr_pymt_amt < 0 OR avg_mdcr_pymt_amt > 500000
ORDER BY rndrng_npi, hcpcs_cd, data_year, place_of_srvc NULLS LAST, avg_mdcr_pymt_amt LIMIT 5
