-- uses: star
WITH suite AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE rndrng_npi IS NULL) AS null_npi,
        count(*) FILTER (WHERE hcpcs_cd IS NULL) AS null_code,
        count(*) FILTER (WHERE place_of_srvc IS NULL) AS null_place,
        count(place_of_srvc) AS n_place,
        count(*) FILTER (WHERE place_of_srvc NOT IN ('F', 'O')) AS bad_place,
        count(*) FILTER (WHERE tot_srvcs IS NULL) AS null_srvcs,
        count(avg_mdcr_pymt_amt) AS n_pay,
        count(*) FILTER (WHERE avg_mdcr_pymt_amt < 0 OR avg_mdcr_pymt_amt > 500000) AS bad_pay
    FROM raw_claims
),
results (expectation, success, observed_value, unexpected_count, unexpected_percent) AS (
    SELECT 'row_count_between', n BETWEEN 1000 AND 10000000, CAST(n AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS DOUBLE) FROM suite
    UNION ALL SELECT 'not_null:rndrng_npi', null_npi = 0, NULL, null_npi, 100.0 * null_npi / NULLIF(n, 0) FROM suite
    UNION ALL SELECT 'not_null:hcpcs_cd', null_code = 0, NULL, null_code, 100.0 * null_code / NULLIF(n, 0) FROM suite
    UNION ALL SELECT 'not_null:place_of_srvc', null_place = 0, NULL, null_place, 100.0 * null_place / NULLIF(n, 0) FROM suite
    UNION ALL SELECT 'in_set:place_of_srvc', bad_place = 0, NULL, bad_place, 100.0 * bad_place / NULLIF(n_place, 0) FROM suite
    UNION ALL SELECT 'not_null:tot_srvcs', null_srvcs = 0, NULL, null_srvcs, 100.0 * null_srvcs / NULLIF(n, 0) FROM suite
    UNION ALL SELECT 'between:avg_mdcr_pymt_amt', bad_pay = 0, NULL, bad_pay, 100.0 * bad_pay / NULLIF(n_pay, 0) FROM suite
)
SELECT 'raw_claims_suite' AS suite_name, DATE '2025-01-02' AS run_date, CAST(count(*) AS INTEGER) AS evaluated,
    CAST(count(*) FILTER (WHERE success) AS INTEGER) AS passed,
    CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS failed, count(*) FILTER (WHERE NOT success) = 0 AS success
FROM results
