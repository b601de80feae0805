-- uses: star
SELECT
    d AS date_day,
    year(d) AS year,
    quarter(d) AS quarter_of_year,
    'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_label,
    month(d) AS month_of_year,
    strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_name_short,
    strftime(d, '%Y-%m') AS year_month,
    weekofyear(d) AS week_of_year,
    day(d) AS day_of_month,
    dayofyear(d) AS day_of_year,
    isodow(d) AS day_of_week_iso,
    strftime(d, '%a') AS day_name,
    isodow(d) IN (6, 7) AS is_weekend,
    year(d + INTERVAL 3 MONTH) AS fiscal_year,
    quarter(d + INTERVAL 3 MONTH) AS fiscal_quarter
FROM (
    SELECT CAST(unnest(generate_series(
        make_date(CAST(lo AS INTEGER), 1, 1), make_date(CAST(hi AS INTEGER), 12, 31), INTERVAL 1 DAY
    )) AS DATE) AS d
    FROM (SELECT min(data_year) AS lo, max(data_year) AS hi FROM fct_claims) AS bounds
    WHERE lo IS NOT NULL
) AS days
