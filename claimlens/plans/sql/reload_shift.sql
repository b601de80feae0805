WITH loads AS (
    SELECT data_year, load_id, lag(load_id) OVER (PARTITION BY data_year ORDER BY load_id) AS earlier
    FROM (SELECT DISTINCT data_year, load_id FROM load_history)
),
paid AS (SELECT data_year, load_id, hcpcs_cd, avg_mdcr_pymt_amt AS x, count(*) AS n FROM load_history WHERE avg_mdcr_pymt_amt IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT l.data_year, l.load_id, p.hcpcs_cd, x, sum(CASE WHEN p.load_id = l.earlier THEN n ELSE 0 END) AS b, sum(CASE WHEN p.load_id = l.load_id THEN n ELSE 0 END) AS a
    FROM loads l JOIN paid p ON p.data_year = l.data_year AND p.load_id IN (l.load_id, l.earlier) WHERE earlier IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT *, sum(b) OVER w AS cb, sum(a) OVER w AS ca, sum(b) OVER g AS nb, sum(a) OVER g AS na FROM sides
    WINDOW w AS (PARTITION BY data_year, load_id, hcpcs_cd ORDER BY x), g AS (PARTITION BY data_year, load_id, hcpcs_cd)
)
SELECT data_year, load_id, hcpcs_cd, CAST(nb AS BIGINT) AS rows_before, CAST(na AS BIGINT) AS rows_after,
    max(abs(CAST(cb AS DOUBLE) / CAST(nb AS DOUBLE) - CAST(ca AS DOUBLE) / CAST(na AS DOUBLE))) AS shift
FROM running WHERE nb > 0 AND na > 0 GROUP BY ALL
