-- uses: star
WITH charged AS (  -- whole cents keep the comparison exact
    SELECT *, CAST(avg_submitted_charge * 100 AS BIGINT) AS cents FROM fct_claims WHERE avg_submitted_charge IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hcpcs_code, data_year ORDER BY cents) AS rn, count(*) OVER (PARTITION BY hcpcs_code, data_year) AS n
    FROM charged
),
quarters AS (
    SELECT hcpcs_code, data_year, n, q.k,
        sum(cents * CASE WHEN rn = 1 + (q.k * (n - 1)) // 4 THEN 4 - (q.k * (n - 1)) % 4 WHEN rn = 2 + (q.k * (n - 1)) // 4 THEN (q.k * (n - 1)) % 4 ELSE 0 END) AS x
    FROM ranked, (VALUES (1), (2), (3)) q(k) GROUP BY ALL
),
limits AS (
    SELECT hcpcs_code, data_year, n, max(x) FILTER (k = 2) AS q2, 2 * max(x) FILTER (k = 3) + 3 * (max(x) FILTER (k = 3) - max(x) FILTER (k = 1)) AS upper8
    FROM quarters GROUP BY ALL
)
SELECT c.provider_npi, c.hcpcs_code, c.data_year, c.avg_submitted_charge, l.n AS peer_count,
    CAST(l.q2 AS DOUBLE) / 400 AS median_charge, CAST(l.upper8 AS DOUBLE) / 800 AS upper_limit
FROM charged c JOIN limits l ON c.hcpcs_code = l.hcpcs_code AND c.data_year = l.data_year
WHERE 8 * c.cents > l.upper8
