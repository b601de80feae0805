-- uses: history
WITH now_s AS (SELECT data_year, CAST(count(*) AS BIGINT) AS row_count, max(load_date) AS latest_load_date,
    CAST(round(sum(avg_mdcr_pymt_amt * tot_srvcs), -4) / 1000000 AS DECIMAL(38,2)) AS payment_millions FROM current_state GROUP BY data_year),
then_s AS (SELECT data_year, CAST(count(*) AS BIGINT) AS row_count, max(load_date) AS latest_load_date,
    CAST(round(sum(avg_mdcr_pymt_amt * tot_srvcs), -4) / 1000000 AS DECIMAL(38,2)) AS payment_millions FROM state_2024_11_01 GROUP BY data_year)
SELECT coalesce(n.data_year, t.data_year) AS data_year, n.row_count AS rows_now, t.row_count AS rows_then,
    n.payment_millions AS payment_millions_now, t.payment_millions AS payment_millions_then,
    CAST(n.row_count - t.row_count AS BIGINT) AS row_change,
    CAST(n.payment_millions - t.payment_millions AS DECIMAL(38,2)) AS payment_change_millions
FROM now_s n FULL OUTER JOIN then_s t ON n.data_year = t.data_year
