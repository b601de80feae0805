-- uses: star
WITH per AS (
    SELECT specialty, sum(total_medicare_payment) AS payment FROM claims_star GROUP BY specialty
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY payment DESC NULLS LAST, specialty ASC NULLS LAST) AS rn FROM per
)
SELECT CASE WHEN rn <= 8 THEN specialty ELSE 'Other' END AS label,
    CAST(sum(payment) AS DECIMAL(38,2)) AS total_payment, CAST(count(*) AS BIGINT) AS specialty_count
FROM ranked GROUP BY 1
