-- uses: star
WITH months AS (
    SELECT year_month, fiscal_year, max(date_day) AS month_end FROM dim_date GROUP BY year_month, fiscal_year
)
SELECT m.year_month, m.fiscal_year,
    CAST(sum(f.total_medicare_payment) AS DECIMAL(38,2)) AS fiscal_ytd_payment
FROM months m LEFT JOIN claims_star f
    ON f.date_key BETWEEN make_date(m.fiscal_year - 1, 10, 1) AND m.month_end
GROUP BY m.year_month, m.fiscal_year
