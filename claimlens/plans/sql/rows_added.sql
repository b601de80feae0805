-- uses: history
SELECT rndrng_npi, hcpcs_cd, data_year, load_date FROM current_state
EXCEPT
SELECT rndrng_npi, hcpcs_cd, data_year, load_date FROM state_before_7
