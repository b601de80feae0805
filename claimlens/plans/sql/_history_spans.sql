-- Versions of each provider with the span of years they held; follows the star schema fragment.
keyed AS (
    SELECT *, concat_ws('|', coalesce('=' || lower(trim(specialty)), ''), coalesce('=' || lower(trim(city)), ''),
        coalesce('=' || lower(trim(state_abbr)), ''), coalesce('=' || lower(trim(zip5)), '')) AS k
    FROM stg_providers
),
marked AS (SELECT *, lag(k) OVER (PARTITION BY provider_npi ORDER BY data_year) AS before FROM keyed),
starts AS (
    SELECT *, row_number() OVER w AS version, lead(data_year) OVER w AS following
    FROM marked WHERE before IS DISTINCT FROM k WINDOW w AS (PARTITION BY provider_npi ORDER BY data_year)
),
provider_spans AS (
    SELECT provider_npi, CAST(version AS INTEGER) AS version, data_year AS valid_from_year,
        CAST(following - 1 AS INTEGER) AS valid_to_year, following IS NULL AS is_current, specialty, city, state_abbr, zip5
    FROM starts
)
