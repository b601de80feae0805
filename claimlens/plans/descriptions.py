"""Column descriptions of the marts, written as column comments with each mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

DESCRIPTIONS = {
    "fct_claims": {
        "claim_key": "MD5 of provider id, procedure code and year joined by '|' (NULL parts as _null_)",
        "provider_npi": "10-digit National Provider Identifier",
        "hcpcs_code": "5-character procedure code",
        "state_abbr": "the provider's state in its latest release year",
        "data_year": "release year of the claims",
        "total_services": "services summed over places of service",
        "beneficiary_count": "largest beneficiary count over places of service (not a sum, to avoid double counting)",
        "total_beneficiary_day_services": "beneficiary-day services summed over places of service",
        "avg_submitted_charge": "service-weighted average submitted charge, exact to the cent",
        "avg_medicare_payment": "service-weighted average Medicare payment, exact to the cent",
        "total_submitted_charges": "sum of average charge x services, to the cent",
        "total_medicare_allowed": "sum of average allowed amount x services, to the cent",
        "total_medicare_payment": "sum of average payment x services, to the cent (total reimbursement)",
        "total_medicare_standardized": "sum of average standardized amount x services, to the cent",
    },
    "dim_providers": {
        "provider_npi": "10-digit National Provider Identifier (one row each)",
        "provider_name": "'last, first middle' for individuals, else the organization name",
        "entity_type": "Individual, Organization or Unknown",
        "urban_rural_classification": "class of the provider's rural-urban commuting area code",
        "source_data_year": "release year the attributes come from (the latest)",
    },
    "dim_procedures": {
        "hcpcs_code": "5-character procedure code (one row each)",
        "hcpcs_level": "Level I (CPT) when the code starts with a digit, else Level II (HCPCS)",
        "hcpcs_category": "category by first letter or by the code's two-character range",
        "source_data_year": "release year the description comes from (the latest)",
    },
    "dim_geography": {
        "state_abbr": "state code as delivered (one row each)",
        "avg_ruca_code": "mean rural-urban code of the state's provider-years",
        "provider_count": "provider-years in the state (not distinct providers)",
        "census_region": "Census region, or Territory / Other",
        "census_division": "Census division, or Territory / Other",
    },
    "dim_date": {
        "date_day": "one row per day of the spine",
        "fiscal_year": "calendar year, plus one from October",
        "fiscal_quarter": "October-December is 1 through July-September 4",
    },
}


def with_descriptions(df: DataFrame, mart: str) -> DataFrame:
    """``df`` with its mart's column descriptions attached as column comments."""
    described = DESCRIPTIONS.get(mart, {})
    for col, text in described.items():
        if col in df.columns:
            df = df.withMetadata(col, {"comment": text})
    return df
