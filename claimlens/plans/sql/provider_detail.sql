-- uses: star
SELECT provider_npi, provider_name, credentials, specialty, entity_type, urban_rural_classification,
    medicare_participating_ind, city, zip5
FROM dim_providers WHERE provider_npi = '2400000013'
