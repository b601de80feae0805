-- A load is judged against the latest good one before it, so loads are taken one after another.
WITH RECURSIVE loads AS (
    SELECT *, row_number() OVER (PARTITION BY data_year ORDER BY load_id) AS rn
    FROM (SELECT data_year, load_id, count(*) AS n FROM load_history GROUP BY ALL)
),
judged AS (
    SELECT data_year, rn, n AS good_n, load_id AS good_id FROM loads WHERE rn = 1
    UNION ALL
    SELECT l.data_year, l.rn, CASE WHEN 10 * l.n >= 8 * j.good_n THEN l.n ELSE j.good_n END, CASE WHEN 10 * l.n >= 8 * j.good_n THEN l.load_id ELSE j.good_id END
    FROM judged j JOIN loads l ON l.data_year = j.data_year AND l.rn = j.rn + 1
),
chosen AS (SELECT data_year, arg_max(good_id, rn) AS load_id FROM judged GROUP BY data_year),
sums AS (
    SELECT rndrng_npi, hcpcs_cd, h.data_year, h.load_id, max(tot_benes) AS benes, sum(tot_srvcs) AS svc, sum(avg_mdcr_pymt_amt * tot_srvcs) AS pay
    FROM load_history h JOIN chosen c ON h.data_year = c.data_year AND h.load_id = c.load_id GROUP BY ALL
),
ints AS (SELECT *, CAST(pay * 10000 AS HUGEINT) AS p, CAST(svc * 100 AS HUGEINT) AS s FROM sums)
SELECT rndrng_npi AS provider_npi, hcpcs_cd AS hcpcs_code, data_year, load_id AS restored_load_id, CAST(benes AS BIGINT) AS beneficiary_count,
    CAST(svc AS DECIMAL(22,2)) AS total_services,
    CAST(CAST(CASE WHEN s <> 0 THEN sign(p) * sign(s) * ((2 * abs(p) + abs(s)) // (2 * abs(s))) END AS DECIMAL(22,2)) * 0.01 AS DECIMAL(22,2)) AS avg_medicare_payment,
    CAST(round(pay, 2) AS DECIMAL(22,2)) AS total_medicare_payment
FROM ints
