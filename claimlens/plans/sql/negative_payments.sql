-- uses: star
SELECT claim_key, provider_npi, hcpcs_code, data_year, avg_submitted_charge, avg_medicare_payment, total_submitted_charges, total_medicare_allowed, total_medicare_payment, total_medicare_standardized,
    CASE WHEN avg_submitted_charge < 0 THEN 'avg_submitted_charge' WHEN avg_medicare_payment < 0 THEN 'avg_medicare_payment' WHEN total_submitted_charges < 0 THEN 'total_submitted_charges' WHEN total_medicare_allowed < 0 THEN 'total_medicare_allowed' WHEN total_medicare_payment < 0 THEN 'total_medicare_payment' WHEN total_medicare_standardized < 0 THEN 'total_medicare_standardized' END AS failing_column
FROM fct_claims WHERE avg_submitted_charge < 0 OR avg_medicare_payment < 0 OR total_submitted_charges < 0 OR total_medicare_allowed < 0 OR total_medicare_payment < 0 OR total_medicare_standardized < 0
