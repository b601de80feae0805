-- uses: history
SELECT data_year, CAST(count(*) AS BIGINT) AS row_count, max(load_date) AS latest_load_date,
    CAST(round(sum(avg_mdcr_pymt_amt * tot_srvcs), -4) / 1000000 AS DECIMAL(38,2)) AS payment_millions
FROM current_state GROUP BY data_year
