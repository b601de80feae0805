-- Star schema over the release lines (all releases), as common table expressions.
raw_claims AS (
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_benes), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_benes) AS DECIMAL(38,10)) END, 0) AS BIGINT) AS tot_benes,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_srvcs), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_srvcs) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS tot_srvcs,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(tot_bene_day_srvcs), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tot_bene_day_srvcs) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS tot_bene_day_srvcs,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_sbmtd_chrg), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_sbmtd_chrg) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_sbmtd_chrg,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_alowd_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_alowd_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_alowd_amt,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_pymt_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_pymt_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_pymt_amt,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(avg_mdcr_stdzd_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(avg_mdcr_stdzd_amt) AS DECIMAL(38,10)) END, 2) AS DECIMAL(12,2)) AS avg_mdcr_stdzd_amt,
        DATE '2025-01-02' AS load_date, CAST(release_year AS INTEGER) AS data_year
    FROM release_rows
),
first_provider_lines AS (
    SELECT *, row_number() OVER (PARTITION BY release_year, rndrng_npi ORDER BY source_file, file_line) AS rn
    FROM release_rows
),
raw_providers AS (
    SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_first_name, rndrng_prvdr_mi, rndrng_prvdr_crdntls,
        rndrng_prvdr_gndr, rndrng_prvdr_ent_cd, rndrng_prvdr_st1, rndrng_prvdr_st2, rndrng_prvdr_city,
        rndrng_prvdr_state_abrvtn, rndrng_prvdr_state_fips, rndrng_prvdr_zip5,
        TRY_CAST(ROUND(CASE WHEN regexp_full_match(trim(rndrng_prvdr_ruca), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(rndrng_prvdr_ruca) AS DECIMAL(38,10)) END, 1) AS DECIMAL(4,1)) AS rndrng_prvdr_ruca,
        rndrng_prvdr_ruca_desc, rndrng_prvdr_cntry, rndrng_prvdr_type, rndrng_prvdr_mdcr_prtcptg_ind,
        DATE '2025-01-02' AS load_date, CAST(release_year AS INTEGER) AS data_year
    FROM first_provider_lines WHERE rn = 1
),
first_procedure_lines AS (
    SELECT *, row_number() OVER (PARTITION BY release_year, hcpcs_cd ORDER BY source_file, file_line) AS rn
    FROM release_rows
),
raw_procedures AS (
    SELECT hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, DATE '2025-01-02' AS load_date,
        CAST(release_year AS INTEGER) AS data_year
    FROM first_procedure_lines WHERE rn = 1
),
stg_claims AS (
    SELECT rndrng_npi AS provider_npi, hcpcs_cd AS hcpcs_code, place_of_srvc AS place_of_service,
        tot_benes AS beneficiary_count, tot_srvcs AS total_services, tot_bene_day_srvcs AS beneficiary_day_services,
        avg_sbmtd_chrg AS avg_submitted_charge, avg_mdcr_alowd_amt AS avg_medicare_allowed_amount,
        avg_mdcr_pymt_amt AS avg_medicare_payment, avg_mdcr_stdzd_amt AS avg_medicare_standardized_amount,
        data_year, load_date AS _source_load_date, TIMESTAMP '2025-01-02 06:00:00' AS _loaded_at
    FROM raw_claims
),
stg_providers AS (
    SELECT rndrng_npi AS provider_npi, rndrng_prvdr_last_org_name AS last_org_name,
        rndrng_prvdr_first_name AS first_name, rndrng_prvdr_mi AS middle_initial,
        rndrng_prvdr_crdntls AS credentials, rndrng_prvdr_ent_cd AS entity_code,
        rndrng_prvdr_st1 AS address_line_1, rndrng_prvdr_st2 AS address_line_2, rndrng_prvdr_city AS city,
        rndrng_prvdr_state_abrvtn AS state_abbr, rndrng_prvdr_state_fips AS state_fips, rndrng_prvdr_zip5 AS zip5,
        rndrng_prvdr_ruca AS ruca_code, rndrng_prvdr_ruca_desc AS ruca_description, rndrng_prvdr_cntry AS country,
        rndrng_prvdr_type AS specialty, rndrng_prvdr_mdcr_prtcptg_ind AS medicare_participating_ind,
        data_year, load_date AS _source_load_date, TIMESTAMP '2025-01-02 06:00:00' AS _loaded_at
    FROM raw_providers
),
stg_procedures AS (
    SELECT hcpcs_cd AS hcpcs_code, hcpcs_desc AS hcpcs_description, hcpcs_drug_ind AS drug_indicator, data_year,
        load_date AS _source_load_date, TIMESTAMP '2025-01-02 06:00:00' AS _loaded_at
    FROM raw_procedures
),
latest_providers AS (
    SELECT *, row_number() OVER (PARTITION BY provider_npi ORDER BY data_year DESC) AS rn FROM stg_providers
),
dim_providers AS (
    SELECT provider_npi,
        CASE WHEN entity_code = 'I'
             THEN trim(coalesce(last_org_name, '') || ', ' || coalesce(first_name, '') || ' ' || coalesce(middle_initial, ''))
             ELSE coalesce(last_org_name, '') END AS provider_name,
        last_org_name, first_name, middle_initial, credentials, CAST(NULL AS VARCHAR) AS gender, entity_code,
        CASE WHEN entity_code = 'I' THEN 'Individual' WHEN entity_code = 'O' THEN 'Organization' ELSE 'Unknown' END
            AS entity_type,
        medicare_participating_ind, specialty, address_line_1, address_line_2, city, state_abbr, state_fips, zip5,
        country, ruca_code, ruca_description,
        CASE WHEN ruca_code BETWEEN 1 AND 3 THEN 'Metropolitan' WHEN ruca_code BETWEEN 4 AND 6 THEN 'Micropolitan'
             WHEN ruca_code BETWEEN 7 AND 9 THEN 'Small Town' WHEN ruca_code >= 10 THEN 'Rural' ELSE 'Unknown' END
            AS urban_rural_classification,
        data_year AS source_data_year, TIMESTAMP '2025-01-02 06:00:00' AS _loaded_at
    FROM latest_providers WHERE rn = 1
),
latest_procedures AS (
    SELECT *, row_number() OVER (PARTITION BY hcpcs_code ORDER BY data_year DESC) AS rn FROM stg_procedures
),
dim_procedures AS (
    SELECT hcpcs_code, hcpcs_description, drug_indicator,
        CASE WHEN regexp_matches(hcpcs_code, '^[0-9]') THEN 'Level I (CPT)' ELSE 'Level II (HCPCS)' END AS hcpcs_level,
        CASE left(hcpcs_code, 1)
            WHEN 'A' THEN 'Transportation & Medical Supplies' WHEN 'B' THEN 'Enteral & Parenteral Therapy'
            WHEN 'C' THEN 'Hospital Outpatient PPS' WHEN 'D' THEN 'Dental Procedures'
            WHEN 'E' THEN 'Durable Medical Equipment' WHEN 'G' THEN 'Professional Services (Temporary)'
            WHEN 'H' THEN 'Behavioral Health & Substance Use' WHEN 'J' THEN 'Drugs & Biologics (Injectable)'
            WHEN 'K' THEN 'DME (SADMERC Temporary)' WHEN 'L' THEN 'Orthotics & Prosthetics'
            WHEN 'M' THEN 'Medical Services' WHEN 'P' THEN 'Pathology & Laboratory' WHEN 'Q' THEN 'Temporary Codes'
            WHEN 'R' THEN 'Diagnostic Radiology' WHEN 'S' THEN 'Temporary National Codes'
            WHEN 'T' THEN 'Medicaid State Codes' WHEN 'V' THEN 'Vision, Hearing & Speech'
            ELSE CASE
                WHEN left(hcpcs_code, 2) BETWEEN '00' AND '09' THEN 'Anesthesia'
                WHEN left(hcpcs_code, 2) BETWEEN '10' AND '69' THEN 'Surgery'
                WHEN left(hcpcs_code, 2) BETWEEN '70' AND '79' THEN 'Radiology'
                WHEN left(hcpcs_code, 2) BETWEEN '80' AND '89' THEN 'Pathology & Lab (CPT)'
                WHEN left(hcpcs_code, 2) BETWEEN '90' AND '99' THEN 'Evaluation, Management & Other'
                ELSE 'Other' END
        END AS hcpcs_category,
        data_year AS source_data_year, TIMESTAMP '2025-01-02 06:00:00' AS _loaded_at
    FROM latest_procedures WHERE rn = 1
),
state_names (code, name, region, division) AS (
    VALUES
    ('CT', 'Connecticut', 'Northeast', 'New England'),
    ('ME', 'Maine', 'Northeast', 'New England'),
    ('MA', 'Massachusetts', 'Northeast', 'New England'),
    ('NH', 'New Hampshire', 'Northeast', 'New England'),
    ('RI', 'Rhode Island', 'Northeast', 'New England'),
    ('VT', 'Vermont', 'Northeast', 'New England'),
    ('NJ', 'New Jersey', 'Northeast', 'Middle Atlantic'),
    ('NY', 'New York', 'Northeast', 'Middle Atlantic'),
    ('PA', 'Pennsylvania', 'Northeast', 'Middle Atlantic'),
    ('IL', 'Illinois', 'Midwest', 'East North Central'),
    ('IN', 'Indiana', 'Midwest', 'East North Central'),
    ('MI', 'Michigan', 'Midwest', 'East North Central'),
    ('OH', 'Ohio', 'Midwest', 'East North Central'),
    ('WI', 'Wisconsin', 'Midwest', 'East North Central'),
    ('IA', 'Iowa', 'Midwest', 'West North Central'),
    ('KS', 'Kansas', 'Midwest', 'West North Central'),
    ('MN', 'Minnesota', 'Midwest', 'West North Central'),
    ('MO', 'Missouri', 'Midwest', 'West North Central'),
    ('NE', 'Nebraska', 'Midwest', 'West North Central'),
    ('ND', 'North Dakota', 'Midwest', 'West North Central'),
    ('SD', 'South Dakota', 'Midwest', 'West North Central'),
    ('DE', 'Delaware', 'South', 'South Atlantic'),
    ('DC', 'District of Columbia', 'South', 'South Atlantic'),
    ('FL', 'Florida', 'South', 'South Atlantic'),
    ('GA', 'Georgia', 'South', 'South Atlantic'),
    ('MD', 'Maryland', 'South', 'South Atlantic'),
    ('NC', 'North Carolina', 'South', 'South Atlantic'),
    ('SC', 'South Carolina', 'South', 'South Atlantic'),
    ('VA', 'Virginia', 'South', 'South Atlantic'),
    ('WV', 'West Virginia', 'South', 'South Atlantic'),
    ('AL', 'Alabama', 'South', 'East South Central'),
    ('KY', 'Kentucky', 'South', 'East South Central'),
    ('MS', 'Mississippi', 'South', 'East South Central'),
    ('TN', 'Tennessee', 'South', 'East South Central'),
    ('AR', 'Arkansas', 'South', 'West South Central'),
    ('LA', 'Louisiana', 'South', 'West South Central'),
    ('OK', 'Oklahoma', 'South', 'West South Central'),
    ('TX', 'Texas', 'South', 'West South Central'),
    ('AZ', 'Arizona', 'West', 'Mountain'),
    ('CO', 'Colorado', 'West', 'Mountain'),
    ('ID', 'Idaho', 'West', 'Mountain'),
    ('MT', 'Montana', 'West', 'Mountain'),
    ('NV', 'Nevada', 'West', 'Mountain'),
    ('NM', 'New Mexico', 'West', 'Mountain'),
    ('UT', 'Utah', 'West', 'Mountain'),
    ('WY', 'Wyoming', 'West', 'Mountain'),
    ('AK', 'Alaska', 'West', 'Pacific'),
    ('CA', 'California', 'West', 'Pacific'),
    ('HI', 'Hawaii', 'West', 'Pacific'),
    ('OR', 'Oregon', 'West', 'Pacific'),
    ('WA', 'Washington', 'West', 'Pacific'),
    ('PR', 'Puerto Rico', 'Territory / Other', 'Territory / Other'),
    ('VI', 'U.S. Virgin Islands', 'Territory / Other', 'Territory / Other'),
    ('GU', 'Guam', 'Territory / Other', 'Territory / Other'),
    ('MP', 'Northern Mariana Islands', 'Territory / Other', 'Territory / Other'),
    ('AS', 'American Samoa', 'Territory / Other', 'Territory / Other')
),
geo_stats AS (
    SELECT state_abbr, sum(ruca_code) AS ruca_sum, count(ruca_code) AS ruca_n, count(*) AS provider_count
    FROM stg_providers WHERE state_abbr IS NOT NULL AND state_abbr <> ''
    GROUP BY state_abbr
),
dim_geography AS (
    SELECT g.state_abbr,
        CASE WHEN ruca_n > 0 THEN CAST(ruca_sum AS DOUBLE) / ruca_n END AS avg_ruca_code,
        CAST(provider_count AS BIGINT) AS provider_count,
        coalesce(s.name, g.state_abbr) AS state_name,
        coalesce(s.region, 'Territory / Other') AS census_region,
        coalesce(s.division, 'Territory / Other') AS census_division,
        CASE WHEN ruca_sum < 4 * ruca_n THEN 'Metropolitan' WHEN ruca_sum < 7 * ruca_n THEN 'Micropolitan'
             WHEN ruca_sum < 10 * ruca_n THEN 'Small Town' ELSE 'Rural' END AS urban_rural_classification
    FROM geo_stats g LEFT JOIN state_names s ON g.state_abbr = s.code
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_of_year,
        strftime(d, '%Y-%m') AS year_month,
        CAST(CASE WHEN month(d) >= 10 THEN year(d) + 1 ELSE year(d) END AS INTEGER) AS fiscal_year
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS t(d)
),
claim_sums AS (
    SELECT provider_npi, hcpcs_code, data_year,
        sum(total_services) AS svc, max(beneficiary_count) AS benes, sum(beneficiary_day_services) AS bene_days,
        sum(avg_submitted_charge * total_services) AS x_chg,
        sum(avg_medicare_allowed_amount * total_services) AS x_alw,
        sum(avg_medicare_payment * total_services) AS x_pay,
        sum(avg_medicare_standardized_amount * total_services) AS x_std
    FROM stg_claims GROUP BY provider_npi, hcpcs_code, data_year
),
claim_ints AS (
    SELECT *, CAST(x_chg * 10000 AS HUGEINT) AS n_chg, CAST(x_pay * 10000 AS HUGEINT) AS n_pay,
        CAST(svc * 100 AS HUGEINT) AS d_svc
    FROM claim_sums
),
fct_claims AS (
    SELECT md5(coalesce(c.provider_npi, '_null_') || '|' || coalesce(c.hcpcs_code, '_null_') || '|'
               || coalesce(CAST(c.data_year AS VARCHAR), '_null_')) AS claim_key,
        c.provider_npi, c.hcpcs_code, p.state_abbr, c.data_year,
        CAST(svc AS DECIMAL(22,2)) AS total_services, CAST(benes AS BIGINT) AS beneficiary_count,
        CAST(bene_days AS DECIMAL(22,2)) AS total_beneficiary_day_services,
        CAST(CAST(CASE WHEN d_svc <> 0 THEN sign(n_chg) * sign(d_svc) * ((2 * abs(n_chg) + abs(d_svc)) // (2 * abs(d_svc))) END
             AS DECIMAL(22,2)) * 0.01 AS DECIMAL(22,2)) AS avg_submitted_charge,
        CAST(CAST(CASE WHEN d_svc <> 0 THEN sign(n_pay) * sign(d_svc) * ((2 * abs(n_pay) + abs(d_svc)) // (2 * abs(d_svc))) END
             AS DECIMAL(22,2)) * 0.01 AS DECIMAL(22,2)) AS avg_medicare_payment,
        CAST(round(x_chg, 2) AS DECIMAL(22,2)) AS total_submitted_charges,
        CAST(round(x_alw, 2) AS DECIMAL(22,2)) AS total_medicare_allowed,
        CAST(round(x_pay, 2) AS DECIMAL(22,2)) AS total_medicare_payment,
        CAST(round(x_std, 2) AS DECIMAL(22,2)) AS total_medicare_standardized
    FROM claim_ints c LEFT JOIN dim_providers p ON c.provider_npi = p.provider_npi
),
claims_star AS (
    SELECT f.*, p.provider_name, p.specialty, p.entity_type, p.city, p.zip5,
        p.urban_rural_classification AS provider_class, r.hcpcs_description, r.hcpcs_category,
        g.state_name, g.census_region, g.census_division,
        make_date(f.data_year, 1, 1) AS date_key, d.fiscal_year
    FROM fct_claims f
    LEFT JOIN dim_providers p ON f.provider_npi = p.provider_npi
    LEFT JOIN dim_procedures r ON f.hcpcs_code = r.hcpcs_code
    LEFT JOIN dim_geography g ON f.state_abbr = g.state_abbr
    LEFT JOIN dim_date d ON make_date(f.data_year, 1, 1) = d.date_day
)
