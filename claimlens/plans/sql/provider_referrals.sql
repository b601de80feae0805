-- uses: star, payer_months
WITH visits AS (SELECT DISTINCT member_id, provider_npi, service_date FROM payer_claims_now WHERE provider_npi IS NOT NULL AND service_date IS NOT NULL),
members AS (
    SELECT a.provider_npi AS from_npi, b.provider_npi AS to_npi, member_id, min(b.service_date - a.service_date) AS days
    FROM visits a JOIN visits b USING (member_id)
    WHERE b.service_date - a.service_date BETWEEN 1 AND 30 AND a.provider_npi <> b.provider_npi GROUP BY ALL
)
SELECT from_npi, to_npi, count(*) AS member_count, avg(days) AS mean_days FROM members GROUP BY ALL
