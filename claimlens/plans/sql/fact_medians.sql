-- uses: star
WITH s AS (
    SELECT total_services AS v, row_number() OVER (ORDER BY total_services) AS rn,
        count(*) OVER () AS n FROM fct_claims WHERE total_services IS NOT NULL
),
p AS (
    SELECT avg_medicare_payment AS v, row_number() OVER (ORDER BY avg_medicare_payment) AS rn,
        count(*) OVER () AS n FROM fct_claims WHERE avg_medicare_payment IS NOT NULL
)
SELECT
    (SELECT CAST(max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1) AS DOUBLE) / 2 FROM s)
        AS median_services,
    (SELECT CAST(max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1) AS DOUBLE) / 2 FROM p)
        AS median_avg_payment
