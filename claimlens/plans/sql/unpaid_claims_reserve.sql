-- uses: runout
WITH built AS (SELECT service_month, lag_months, coalesce(paid_to_date, 0) AS paid FROM runout),
ages AS (SELECT service_month, max(lag_months) AS age, arg_max(paid, lag_months) AS paid FROM built GROUP BY service_month),
steps AS (
    SELECT a.lag_months AS k, CASE WHEN sum(a.paid) = 0 THEN 1.0 ELSE CAST(sum(b.paid) AS DOUBLE) / CAST(sum(a.paid) AS DOUBLE) END AS step
    FROM built a JOIN built b ON b.service_month = a.service_month AND b.lag_months = a.lag_months + 1 GROUP BY a.lag_months
),
factors AS (SELECT service_month, age, any_value(paid) AS paid, coalesce(product(step), 1) AS f FROM ages LEFT JOIN steps ON k >= age GROUP BY ALL)
SELECT service_month, age AS age_months, CAST(paid AS DECIMAL(38,2)) AS paid_to_date, f AS growth_factor,
    round(CAST(paid AS DOUBLE) * f, 2) AS expected_paid, round(CAST(paid AS DOUBLE) * f - CAST(paid AS DOUBLE), 2) AS outstanding
FROM factors
