-- uses: star
WITH region_grants_n AS (
    SELECT DISTINCT lower(trim(user_principal_name)) AS u, lower(trim(allowed_region)) AS g
    FROM region_grants WHERE user_principal_name IS NOT NULL AND allowed_region IS NOT NULL
),
entity_grants_n AS (
    SELECT DISTINCT lower(trim(user_principal_name)) AS u, lower(trim(allowed_entity_type)) AS g
    FROM entity_grants WHERE user_principal_name IS NOT NULL AND allowed_entity_type IS NOT NULL
),
visible AS (
    SELECT DISTINCT e.u, f.claim_key, f.entity_type, f.total_medicare_payment
    FROM claims_star f JOIN entity_grants_n e ON e.g = 'all' OR lower(f.entity_type) = e.g
)
SELECT u AS user_principal_name, entity_type, CAST(count(*) AS BIGINT) AS visible_rows,
    CAST(sum(total_medicare_payment) AS DECIMAL(38,2)) AS total_payment
FROM visible GROUP BY u, entity_type
