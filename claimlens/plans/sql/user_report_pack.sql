-- uses: star
WITH region_grants_n AS (
    SELECT DISTINCT lower(trim(user_principal_name)) AS u, lower(trim(allowed_region)) AS g
    FROM region_grants WHERE user_principal_name IS NOT NULL AND allowed_region IS NOT NULL
),
entity_grants_n AS (
    SELECT DISTINCT lower(trim(user_principal_name)) AS u, lower(trim(allowed_entity_type)) AS g
    FROM entity_grants WHERE user_principal_name IS NOT NULL AND allowed_entity_type IS NOT NULL
),
users AS (SELECT u FROM region_grants_n UNION SELECT u FROM entity_grants_n),
visible AS (
    SELECT users.u, f.*
    FROM users CROSS JOIN claims_star f
    WHERE (users.u NOT IN (SELECT u FROM region_grants_n)
           OR EXISTS (SELECT 1 FROM region_grants_n r WHERE r.u = users.u AND (r.g = 'all' OR lower(f.census_region) = r.g)))
      AND (users.u NOT IN (SELECT u FROM entity_grants_n)
           OR EXISTS (SELECT 1 FROM entity_grants_n e WHERE e.u = users.u AND (e.g = 'all' OR lower(f.entity_type) = e.g)))
),
items AS (
    SELECT u, 'state' AS report, state_abbr AS item, count(DISTINCT provider_npi) AS n, sum(total_medicare_payment) AS paid,
        sum(total_services) AS units, sum(sum(total_medicare_payment)) OVER (PARTITION BY u) AS divisor
    FROM visible WHERE state_abbr IS NOT NULL GROUP BY u, state_abbr
    UNION ALL
    SELECT u, 'provider', provider_npi, 1, sum(total_medicare_payment), sum(total_services),
        sum(sum(total_medicare_payment)) OVER (PARTITION BY u)
    FROM visible GROUP BY u, provider_npi
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u, report ORDER BY paid DESC NULLS LAST, item) AS place FROM items)
SELECT u AS user_principal_name, report, item, CAST(CASE WHEN report = 'provider' THEN place END AS INTEGER) AS rank,
    CAST(n AS BIGINT) AS total_providers, CAST(paid AS DECIMAL(38,2)) AS total_payment,
    CAST(units AS DECIMAL(38,2)) AS total_services,
    CAST(paid AS DOUBLE) / NULLIF(CAST(units AS DOUBLE), 0) AS avg_cost_per_claim,
    CAST(paid AS DOUBLE) / NULLIF(CAST(divisor AS DOUBLE), 0) AS payment_share
FROM ranked WHERE report = 'state' OR place <= 10
