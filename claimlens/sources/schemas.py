"""Explicit schemas of the inputs and of the typed raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

# Provider columns of a release line, in file order.
PROVIDER_TEXT_COLUMNS = [
    "rndrng_npi",
    "rndrng_prvdr_last_org_name",
    "rndrng_prvdr_first_name",
    "rndrng_prvdr_mi",
    "rndrng_prvdr_crdntls",
    "rndrng_prvdr_gndr",
    "rndrng_prvdr_ent_cd",
    "rndrng_prvdr_st1",
    "rndrng_prvdr_st2",
    "rndrng_prvdr_city",
    "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_state_fips",
    "rndrng_prvdr_zip5",
    "rndrng_prvdr_ruca",
    "rndrng_prvdr_ruca_desc",
    "rndrng_prvdr_cntry",
    "rndrng_prvdr_type",
    "rndrng_prvdr_mdcr_prtcptg_ind",
]
PROCEDURE_TEXT_COLUMNS = ["hcpcs_cd", "hcpcs_desc", "hcpcs_drug_ind"]
MEASURE_TEXT_COLUMNS = [
    "place_of_srvc",
    "tot_benes",
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
]
# The 29 source columns of a release file; all are read as text.
RELEASE_COLUMNS = PROVIDER_TEXT_COLUMNS + PROCEDURE_TEXT_COLUMNS + MEASURE_TEXT_COLUMNS
RELEASE_KEY_COLUMNS = ["rndrng_npi", "hcpcs_cd"]

# Numeric source columns, checked by the load audit.
NUMERIC_SOURCE_COLUMNS = [
    "tot_benes",
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
    "rndrng_prvdr_ruca",
]
CLAIM_AMOUNT_COLUMNS = [
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
]
CLAIM_MEASURES = ["tot_benes"] + CLAIM_AMOUNT_COLUMNS

RELEASE_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in RELEASE_COLUMNS])

RELEASE_ROWS_SCHEMA = StructType(
    RELEASE_TEXT_SCHEMA.fields
    + [
        StructField("release_year", IntegerType(), False),
        StructField("source_file", StringType(), False),
        StructField("file_line", LongType(), False),
    ]
)

RAW_CLAIMS_SCHEMA = StructType(
    [
        StructField("rndrng_npi", StringType()),
        StructField("hcpcs_cd", StringType()),
        StructField("place_of_srvc", StringType()),
        StructField("tot_benes", LongType()),
    ]
    + [StructField(c, MONEY) for c in CLAIM_AMOUNT_COLUMNS]
    + [StructField("load_date", DateType()), StructField("data_year", IntegerType())]
)

RAW_PROVIDERS_SCHEMA = StructType(
    [
        StructField(c, DecimalType(4, 1) if c == "rndrng_prvdr_ruca" else StringType())
        for c in PROVIDER_TEXT_COLUMNS
    ]
    + [StructField("load_date", DateType()), StructField("data_year", IntegerType())]
)

RAW_PROCEDURES_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PROCEDURE_TEXT_COLUMNS]
    + [StructField("load_date", DateType()), StructField("data_year", IntegerType())]
)

# Row image of the yearly claims table as kept in load history and change feeds.
CLAIM_IMAGE_SCHEMA = StructType(
    [
        StructField("rndrng_npi", StringType()),
        StructField("hcpcs_cd", StringType()),
        StructField("place_of_srvc", StringType()),
        StructField("tot_benes", LongType()),
    ]
    + [StructField(c, MONEY) for c in CLAIM_AMOUNT_COLUMNS]
    + [StructField("load_date", DateType()), StructField("data_year", IntegerType())]
)
CLAIM_IMAGE_KEY = ["rndrng_npi", "hcpcs_cd", "place_of_srvc", "data_year"]

CLAIM_CHANGES_SCHEMA = StructType(
    CLAIM_IMAGE_SCHEMA.fields
    + [
        StructField("_action", StringType()),
        StructField("_is_update", BooleanType()),
        StructField("_row_id", StringType()),
        StructField("_seq", LongType()),
        StructField("_commit_version", LongType()),
        StructField("_commit_timestamp", TimestampNTZType()),
    ]
)

LOAD_HISTORY_SCHEMA = StructType(
    CLAIM_IMAGE_SCHEMA.fields
    + [StructField("load_id", LongType()), StructField("loaded_at", TimestampNTZType())]
)

PAYER_CLAIMS_SCHEMA = StructType(
    [
        StructField("claim_id", StringType()),
        StructField("member_id", StringType()),
        StructField("provider_npi", StringType()),
        StructField("service_date", DateType()),
        StructField("icd10_primary", StringType()),
        StructField("billed_amount", MONEY),
        StructField("allowed_amount", MONEY),
        StructField("paid_amount", MONEY),
        StructField("claim_status", StringType()),
        StructField("source_file_name", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

QUERY_HISTORY_SCHEMA = StructType(
    [
        StructField("query_id", StringType()),
        StructField("query_type", StringType()),
        StructField("query_text", StringType()),
        StructField("warehouse_name", StringType()),
        StructField("warehouse_size", StringType()),
        StructField("execution_status", StringType()),
        StructField("start_time", TimestampNTZType()),
        StructField("credits_used", DecimalType(12, 4)),
        StructField("execution_time", LongType()),
        StructField("queued_overload_time", LongType()),
        StructField("compilation_time", LongType()),
        StructField("bytes_scanned", LongType()),
        StructField("rows_produced", LongType()),
    ]
)

REGION_GRANTS_SCHEMA = StructType(
    [StructField("user_principal_name", StringType()), StructField("allowed_region", StringType())]
)
ENTITY_GRANTS_SCHEMA = StructType(
    [StructField("user_principal_name", StringType()), StructField("allowed_entity_type", StringType())]
)
