-- uses: star
SELECT provider_npi, provider_name, specialty, city, state_abbr FROM dim_providers
WHERE contains(lower(provider_name), lower('VEL'))
