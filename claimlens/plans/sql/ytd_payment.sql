-- uses: star
WITH months AS (
    SELECT year, month_of_year, max(date_day) AS month_end FROM dim_date GROUP BY year, month_of_year
)
SELECT m.year, m.month_of_year,
    CAST(sum(f.total_medicare_payment) AS DECIMAL(38,2)) AS ytd_payment
FROM months m LEFT JOIN claims_star f
    ON f.date_key BETWEEN make_date(m.year, 1, 1) AND m.month_end
GROUP BY m.year, m.month_of_year
