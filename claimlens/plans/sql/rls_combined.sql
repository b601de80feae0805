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
)
SELECT u AS user_principal_name, census_region, entity_type, CAST(count(*) AS BIGINT) AS visible_rows,
    CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
FROM visible GROUP BY u, census_region, entity_type
