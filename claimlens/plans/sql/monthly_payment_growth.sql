-- uses: star, payer_months
WITH per AS (
    SELECT state_abbr, service_month, CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_payment
    FROM payer_months WHERE service_month IS NOT NULL GROUP BY 1, 2
)
SELECT a.state_abbr, a.service_month, a.total_payment, b.total_payment AS prior_payment,
    CAST(a.total_payment - b.total_payment AS DOUBLE) / NULLIF(CAST(b.total_payment AS DOUBLE), 0) AS mom_growth
FROM per a LEFT JOIN per b
    ON a.state_abbr IS NOT DISTINCT FROM b.state_abbr AND b.service_month = a.service_month - INTERVAL 1 MONTH
