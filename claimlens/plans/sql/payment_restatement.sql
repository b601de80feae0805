-- uses: star, history_spans
WITH sides AS (
    SELECT f.data_year, h.specialty, h.state_abbr, f.provider_npi, f.total_medicare_payment AS pay, 'then' AS side
    FROM fct_claims f JOIN provider_spans h ON f.provider_npi = h.provider_npi
        AND f.data_year >= h.valid_from_year AND f.data_year <= coalesce(h.valid_to_year, 9999)
    UNION ALL
    SELECT f.data_year, h.specialty, h.state_abbr, f.provider_npi, f.total_medicare_payment, 'latest'
    FROM fct_claims f JOIN provider_spans h ON f.provider_npi = h.provider_npi AND h.is_current
)
SELECT data_year, specialty, state_abbr,
    CAST(sum(pay) FILTER (side = 'then') AS DECIMAL(38,2)) AS payment_then,
    CAST(sum(pay) FILTER (side = 'latest') AS DECIMAL(38,2)) AS payment_latest,
    count(DISTINCT provider_npi) FILTER (side = 'then') AS providers_then,
    count(DISTINCT provider_npi) FILTER (side = 'latest') AS providers_latest
FROM sides GROUP BY ALL
