-- uses: star
WITH lines AS (
    SELECT provider_npi, hcpcs_code, state_abbr, data_year, total_medicare_payment AS pay, total_services AS svc
    FROM fct_claims WHERE total_medicare_payment IS NOT NULL AND total_services <> 0
),
years AS (SELECT DISTINCT a.data_year FROM lines a JOIN lines b ON a.data_year = b.data_year + 1),
pairs AS (
    SELECT coalesce(n.data_year, b.data_year + 1) AS data_year, coalesce(n.state_abbr, b.state_abbr) AS state_abbr,
        n.pay AS p1, n.svc AS s1, b.pay AS p0, b.svc AS s0
    FROM lines n FULL JOIN lines b ON n.provider_npi = b.provider_npi AND n.hcpcs_code = b.hcpcs_code AND n.data_year = b.data_year + 1
)
SELECT data_year, state_abbr,
    CAST(sum(coalesce(p1, 0)) - sum(coalesce(p0, 0)) AS DECIMAL(38,2)) AS payment_change,
    CAST(coalesce(sum(p1) FILTER (p0 IS NULL), 0) AS DECIMAL(38,2)) AS entered_payment,
    CAST(-coalesce(sum(p0) FILTER (p1 IS NULL), 0) AS DECIMAL(38,2)) AS left_payment,
    CAST(round(CAST(coalesce(sum(CAST(s1 - s0 AS DOUBLE) * CAST(p0 AS DOUBLE) / CAST(s0 AS DOUBLE)), 0) AS DECIMAL(38,6)), 2) AS DOUBLE) AS volume_effect,
    CAST(round(CAST(coalesce(sum(CAST(p1 AS DOUBLE) - CAST(p0 AS DOUBLE) / CAST(s0 AS DOUBLE) * CAST(s1 AS DOUBLE)), 0) AS DECIMAL(38,6)), 2) AS DOUBLE) AS price_effect
FROM pairs WHERE data_year IN (SELECT data_year FROM years) GROUP BY ALL
