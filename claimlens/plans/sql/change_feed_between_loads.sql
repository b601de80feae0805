WITH old_rows AS (
    SELECT DISTINCT rndrng_npi, hcpcs_cd, place_of_srvc, data_year, tot_benes, tot_srvcs, tot_bene_day_srvcs,
        avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt
    FROM load_history WHERE load_id = 4
),
new_rows AS (
    SELECT DISTINCT rndrng_npi, hcpcs_cd, place_of_srvc, data_year, tot_benes, tot_srvcs, tot_bene_day_srvcs,
        avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt
    FROM load_history WHERE load_id = 6
),
changes AS (
    SELECT *, 'INSERT' AS _action FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
    UNION ALL
    SELECT *, 'DELETE' AS _action FROM (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows)
),
both_sides AS (
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, data_year FROM changes
    GROUP BY rndrng_npi, hcpcs_cd, place_of_srvc, data_year
    HAVING count(*) FILTER (WHERE _action = 'INSERT') > 0 AND count(*) FILTER (WHERE _action = 'DELETE') > 0
)
SELECT c.*, EXISTS (
    SELECT 1 FROM both_sides b
    WHERE b.rndrng_npi IS NOT DISTINCT FROM c.rndrng_npi AND b.hcpcs_cd IS NOT DISTINCT FROM c.hcpcs_cd
      AND b.place_of_srvc IS NOT DISTINCT FROM c.place_of_srvc AND b.data_year IS NOT DISTINCT FROM c.data_year
) AS _is_update
FROM changes c
