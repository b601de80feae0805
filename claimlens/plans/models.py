"""Staging views and the star schema marts.

Staging renames raw columns to business names and stamps the load. The marts are:

* ``dim_providers``: latest-year attributes per NPI, with display name, entity label and
  rural-urban class;
* ``dim_procedures``: latest-year description per code, with level and category;
* ``dim_geography``: per state the mean RUCA code and provider-year count, with Census names;
* ``dim_date``: one row per day with calendar and fiscal attributes;
* ``fct_claims``: one row per provider, procedure and year, places of service combined.

Everything is a lazy DataFrame; :func:`build_marts` wires them from a data folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.calendar import calendar_columns, ntz, year_start
from claimlens.functions.geography import attach_state_names
from claimlens.functions.labels import (
    entity_type,
    hcpcs_category,
    hcpcs_level,
    provider_name,
    provider_ruca_class,
    state_ruca_class,
    surrogate_key,
)
from claimlens.functions.numeric import round_half_away_ratio
from claimlens.operators.dedup import latest_per_key
from claimlens.plans import ingest

RUN_TIMESTAMP = dt.datetime(2025, 1, 2, 6, 0, 0)
DATE_START = dt.date(2019, 1, 1)
DATE_END = dt.date(2024, 12, 31)


def _stamp(loaded_at: dt.datetime) -> F.Column:
    return ntz(loaded_at).alias("_loaded_at")


# Staging ------------------------------------------------------------------------------

def stg_claims(raw: DataFrame, loaded_at: dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Raw claims with business column names, source load date and a load stamp."""
    return raw.select(
        F.col("rndrng_npi").alias("provider_npi"),
        F.col("hcpcs_cd").alias("hcpcs_code"),
        F.col("place_of_srvc").alias("place_of_service"),
        F.col("tot_benes").alias("beneficiary_count"),
        F.col("tot_srvcs").alias("total_services"),
        F.col("tot_bene_day_srvcs").alias("beneficiary_day_services"),
        F.col("avg_sbmtd_chrg").alias("avg_submitted_charge"),
        F.col("avg_mdcr_alowd_amt").alias("avg_medicare_allowed_amount"),
        F.col("avg_mdcr_pymt_amt").alias("avg_medicare_payment"),
        F.col("avg_mdcr_stdzd_amt").alias("avg_medicare_standardized_amount"),
        "data_year",
        F.col("load_date").alias("_source_load_date"),
        _stamp(loaded_at),
    )


def stg_providers(raw: DataFrame, loaded_at: dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Raw providers with business column names; gender is not carried."""
    p = "rndrng_prvdr_"
    return raw.select(
        F.col("rndrng_npi").alias("provider_npi"),
        F.col(p + "last_org_name").alias("last_org_name"),
        F.col(p + "first_name").alias("first_name"),
        F.col(p + "mi").alias("middle_initial"),
        F.col(p + "crdntls").alias("credentials"),
        F.col(p + "ent_cd").alias("entity_code"),
        F.col(p + "st1").alias("address_line_1"),
        F.col(p + "st2").alias("address_line_2"),
        F.col(p + "city").alias("city"),
        F.col(p + "state_abrvtn").alias("state_abbr"),
        F.col(p + "state_fips").alias("state_fips"),
        F.col(p + "zip5").alias("zip5"),
        F.col(p + "ruca").alias("ruca_code"),
        F.col(p + "ruca_desc").alias("ruca_description"),
        F.col(p + "cntry").alias("country"),
        F.col(p + "type").alias("specialty"),
        F.col(p + "mdcr_prtcptg_ind").alias("medicare_participating_ind"),
        "data_year",
        F.col("load_date").alias("_source_load_date"),
        _stamp(loaded_at),
    )


def stg_procedures(raw: DataFrame, loaded_at: dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """Raw procedures with business column names."""
    return raw.select(
        F.col("hcpcs_cd").alias("hcpcs_code"),
        F.col("hcpcs_desc").alias("hcpcs_description"),
        F.col("hcpcs_drug_ind").alias("drug_indicator"),
        "data_year",
        F.col("load_date").alias("_source_load_date"),
        _stamp(loaded_at),
    )


# Dimensions ---------------------------------------------------------------------------

def dim_providers(stg: DataFrame, loaded_at: dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """One row per NPI from its latest data year (type 1: history is overwritten)."""
    latest = latest_per_key(stg.drop("_source_load_date", "_loaded_at"), ["provider_npi"], ["data_year"], repeats=True)
    return latest.select(
        "provider_npi",
        provider_name(F.col("entity_code"), F.col("last_org_name"), F.col("first_name"), F.col("middle_initial")).alias(
            "provider_name"
        ),
        "last_org_name",
        "first_name",
        "middle_initial",
        "credentials",
        F.lit(None).cast("string").alias("gender"),
        "entity_code",
        entity_type(F.col("entity_code")).alias("entity_type"),
        "medicare_participating_ind",
        "specialty",
        "address_line_1",
        "address_line_2",
        "city",
        "state_abbr",
        "state_fips",
        "zip5",
        "country",
        "ruca_code",
        "ruca_description",
        provider_ruca_class(F.col("ruca_code")).alias("urban_rural_classification"),
        F.col("data_year").alias("source_data_year"),
        _stamp(loaded_at),
    )


TRACKED = ["specialty", "city", "state_abbr", "zip5"]


def provider_history(stg: DataFrame) -> DataFrame:
    """Provider dimension with history: one row per NPI and span of years with equal attributes.

    A new version starts where specialty or location differ from the NPI's previous year, case
    and surrounding spaces aside; years without a row neither start nor end one.
    """
    years = Window.partitionBy("provider_npi").orderBy("data_year")
    values = F.struct(*[F.lower(F.trim(c)).alias(c) for c in TRACKED])
    compared = stg.select("provider_npi", "data_year", *TRACKED, values.alias("_now"))
    starts = compared.withColumn("_before", F.lag("_now").over(years)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    following = F.lead("data_year").over(years)
    return starts.select(
        "provider_npi",
        F.row_number().over(years).alias("version"),
        F.col("data_year").cast("int").alias("valid_from_year"),
        (following - 1).cast("int").alias("valid_to_year"),
        following.isNull().alias("is_current"),
        *TRACKED,
    )


def dim_procedures(stg: DataFrame, loaded_at: dt.datetime = RUN_TIMESTAMP) -> DataFrame:
    """One row per procedure code from its latest data year, with level and category."""
    latest = latest_per_key(stg.drop("_source_load_date", "_loaded_at"), ["hcpcs_code"], ["data_year"], repeats=True)
    return latest.select(
        "hcpcs_code",
        "hcpcs_description",
        "drug_indicator",
        hcpcs_level(F.col("hcpcs_code")).alias("hcpcs_level"),
        hcpcs_category(F.col("hcpcs_code")).alias("hcpcs_category"),
        F.col("data_year").alias("source_data_year"),
        _stamp(loaded_at),
    )


def dim_geography(stg: DataFrame) -> DataFrame:
    """Per state code: mean RUCA, provider-year count, Census names and class.

    The class compares the exact mean (sum against count times the threshold), so a mean
    that prints as 4.0 but lies just below it is still Metropolitan.
    """
    states = stg.where(F.col("state_abbr").isNotNull() & (F.col("state_abbr") != ""))
    agg = states.groupBy("state_abbr").agg(
        F.sum("ruca_code").alias("_ruca_sum"),
        F.count("ruca_code").alias("_ruca_n"),
        F.count(F.lit(1)).alias("provider_count"),
    )
    n = F.col("_ruca_n")
    total = F.col("_ruca_sum")
    agg = agg.select(
        "state_abbr",
        F.try_divide(total.cast("double"), n.cast("double")).alias("avg_ruca_code"),
        "provider_count",
        state_ruca_class(total < n * 4, total < n * 7, total < n * 10).alias("urban_rural_classification"),
    )
    named = attach_state_names(agg)
    return named.select(
        "state_abbr",
        "avg_ruca_code",
        "provider_count",
        "state_name",
        "census_region",
        "census_division",
        "urban_rural_classification",
    )


def dim_date(spark: SparkSession, start: dt.date = DATE_START, end: dt.date = DATE_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; the length follows the bounds."""
    days = (end - start).days + 1
    spine = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    return spine.select("date_day", *[c.alias(name) for name, c in calendar_columns(F.col("date_day")).items()])


def dim_date_covering(fact: DataFrame, start: dt.date = DATE_START, end: dt.date = DATE_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, widened to all calendar years of ``fact``."""
    bounds = fact.agg(F.min("data_year").cast("int").alias("lo"), F.max("data_year").cast("int").alias("hi"))
    first = F.least(F.lit(start), F.make_date("lo", F.lit(1), F.lit(1)))
    last = F.greatest(F.lit(end), F.make_date("hi", F.lit(12), F.lit(31)))
    spine = bounds.select(F.explode(F.sequence(first, last)).alias("date_day"))
    return spine.select("date_day", *[c.alias(name) for name, c in calendar_columns(F.col("date_day")).items()])


def dim_date_for_years(fact: DataFrame) -> DataFrame:
    """One row per day of every calendar year from the fact's first to its last ``data_year``.

    The bounds come from a one-row aggregate that is exploded into days, so the plan stays
    lazy and the spine's size follows the data (366 rows per year at most). No rows when the
    fact has no year.
    """
    bounds = fact.agg(F.min("data_year").alias("lo"), F.max("data_year").alias("hi")).where(F.col("lo").isNotNull())
    first = F.make_date(F.col("lo").cast("int"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("hi").cast("int"), F.lit(12), F.lit(31))
    spine = bounds.select(F.explode(F.sequence(first, last)).alias("date_day"))
    return spine.select("date_day", *[c.alias(name) for name, c in calendar_columns(F.col("date_day")).items()])


# Fact ---------------------------------------------------------------------------------

_EXTENDED = {
    "total_submitted_charges": "avg_submitted_charge",
    "total_medicare_allowed": "avg_medicare_allowed_amount",
    "total_medicare_payment": "avg_medicare_payment",
    "total_medicare_standardized": "avg_medicare_standardized_amount",
}


def claim_measures(stg_claims_df: DataFrame) -> DataFrame:
    """Fact measures per (NPI, code, year) before the provider's state is attached.

    Service totals are summed, beneficiaries take the maximum (F and O rows would double
    count), averages are service-weighted and rounded exactly, and extended totals are
    exact sums of amount x services rounded to cents.
    """
    amounts = sorted(set(_EXTENDED.values()))
    agg = stg_claims_df.groupBy("provider_npi", "hcpcs_code", "data_year").agg(
        F.sum("total_services").alias("_services"),
        F.max("beneficiary_count").alias("_benes"),
        F.sum("beneficiary_day_services").alias("_bene_days"),
        *[F.sum(F.col(a) * F.col("total_services")).alias(f"_x_{a}") for a in amounts],
    )

    def weighted(src: str):
        return round_half_away_ratio(F.col(f"_x_{src}"), 4, F.col("_services"), 2).cast("decimal(22,2)")

    return agg.select(
        surrogate_key(F.col("provider_npi"), F.col("hcpcs_code"), F.col("data_year")).alias("claim_key"),
        "provider_npi",
        "hcpcs_code",
        "data_year",
        F.col("_services").cast("decimal(22,2)").alias("total_services"),
        F.col("_benes").cast("bigint").alias("beneficiary_count"),
        F.col("_bene_days").cast("decimal(22,2)").alias("total_beneficiary_day_services"),
        weighted("avg_submitted_charge").alias("avg_submitted_charge"),
        weighted("avg_medicare_payment").alias("avg_medicare_payment"),
        *[F.round(F.col(f"_x_{src}"), 2).cast("decimal(22,2)").alias(out) for out, src in _EXTENDED.items()],
    )


FACT_COLUMNS = [
    "claim_key", "provider_npi", "hcpcs_code", "state_abbr", "data_year", "total_services", "beneficiary_count",
    "total_beneficiary_day_services", "avg_submitted_charge", "avg_medicare_payment", "total_submitted_charges",
    "total_medicare_allowed", "total_medicare_payment", "total_medicare_standardized",
]


def fct_claims(stg_claims_df: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per (NPI, code, year) with the provider's latest state (NULL without a provider).

    The claims are aggregated before the state is attached, so the join sees one row per
    fact row rather than one per release line.
    """
    measures = claim_measures(stg_claims_df)
    states = providers.select("provider_npi", "state_abbr")
    return measures.join(states, "provider_npi", "left").select(*FACT_COLUMNS)


# Star ---------------------------------------------------------------------------------

def claims_star(
    fact: DataFrame,
    providers: DataFrame,
    procedures: DataFrame,
    geography: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Each fact row with provider, procedure, state and date attributes (left joins).

    Every dimension is unique on its key, so no row is added or lost. The date spine has a
    fixed size (one row per day of its bounds) and is broadcast; the other dimensions are
    left to adaptive execution, which broadcasts them when they turn out small.
    """
    p = providers.select(
        "provider_npi",
        "provider_name",
        "specialty",
        "entity_type",
        "city",
        "zip5",
        F.col("urban_rural_classification").alias("provider_class"),
    )
    c = procedures.select("hcpcs_code", "hcpcs_description", "hcpcs_category")
    g = geography.select("state_abbr", "state_name", "census_region", "census_division")
    d = F.broadcast(dates.select(F.col("date_day").alias("date_key"), "fiscal_year"))
    star = (
        fact.withColumn("date_key", year_start(F.col("data_year")))
        .join(p, "provider_npi", "left")
        .join(c, "hcpcs_code", "left")
        .join(g, "state_abbr", "left")
        .join(d, "date_key", "left")
    )
    return star.select(*fact.columns, *[x for x in p.columns if x != "provider_npi"],
                       "hcpcs_description", "hcpcs_category", "state_name", "census_region",
                       "census_division", "date_key", "fiscal_year")


def star_from_measures(
    measures: DataFrame,
    providers: DataFrame,
    procedures: DataFrame,
    geography: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """The star built from unjoined fact measures: one provider join gives both the fact's
    state and the provider attributes (same rows as :func:`claims_star` over the fact)."""
    p = providers.select(
        "provider_npi", "state_abbr", "provider_name", "specialty", "entity_type", "city", "zip5",
        F.col("urban_rural_classification").alias("provider_class"),
    )
    fact = measures.join(p, "provider_npi", "left")
    c = procedures.select("hcpcs_code", "hcpcs_description", "hcpcs_category")
    g = geography.select("state_abbr", "state_name", "census_region", "census_division")
    d = F.broadcast(dates.select(F.col("date_day").alias("date_key"), "fiscal_year"))
    star = (
        fact.withColumn("date_key", year_start(F.col("data_year")))
        .join(c, "hcpcs_code", "left")
        .join(g, "state_abbr", "left")
        .join(d, "date_key", "left")
    )
    return star.select(*FACT_COLUMNS, "provider_name", "specialty", "entity_type", "city", "zip5", "provider_class",
                       "hcpcs_description", "hcpcs_category", "state_name", "census_region", "census_division",
                       "date_key", "fiscal_year")


@dataclass
class Marts:
    """The staging views and marts of one data folder, as lazy DataFrames."""

    stg_claims: DataFrame
    stg_providers: DataFrame
    stg_procedures: DataFrame
    dim_providers: DataFrame
    dim_procedures: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    fct_claims: DataFrame
    claim_measures: DataFrame | None = None

    def star(self) -> DataFrame:
        if self.claim_measures is not None:
            return star_from_measures(
                self.claim_measures, self.dim_providers, self.dim_procedures, self.dim_geography, self.dim_date
            )
        return claims_star(self.fct_claims, self.dim_providers, self.dim_procedures, self.dim_geography, self.dim_date)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_providers": self.dim_providers,
            "dim_procedures": self.dim_procedures,
            "dim_geography": self.dim_geography,
            "dim_date": self.dim_date,
            "fct_claims": self.fct_claims,
        }


def latest_state(stg: DataFrame) -> DataFrame:
    """Each NPI's state in its latest data year: the only provider column the fact needs."""
    return latest_per_key(stg.select("provider_npi", "state_abbr", "data_year"), ["provider_npi"], ["data_year"]).select(
        "provider_npi", "state_abbr"
    )


def marts_from_raw(
    spark: SparkSession,
    raw_claims: DataFrame,
    raw_providers: DataFrame,
    raw_procedures: DataFrame,
    loaded_at: dt.datetime = RUN_TIMESTAMP,
    narrow_providers: DataFrame | None = None,
) -> Marts:
    """Staging and marts over the given raw tables.

    ``narrow_providers`` may give the same raw providers with only state and RUCA filled;
    the geography and the fact's state then come from it, so those two plans do not carry
    every provider column through their per-key picks.
    """
    sc = stg_claims(raw_claims, loaded_at)
    sp = stg_providers(raw_providers, loaded_at)
    narrow = stg_providers(narrow_providers, loaded_at) if narrow_providers is not None else sp
    spr = stg_procedures(raw_procedures, loaded_at)
    providers = dim_providers(sp, loaded_at)
    measures = claim_measures(sc)
    return Marts(
        stg_claims=sc,
        stg_providers=sp,
        stg_procedures=spr,
        dim_providers=providers,
        dim_procedures=dim_procedures(spr, loaded_at),
        dim_geography=dim_geography(narrow),
        dim_date=dim_date_covering(sc),
        fct_claims=measures.join(latest_state(narrow), "provider_npi", "left").select(*FACT_COLUMNS),
        claim_measures=measures,
    )


def build_marts(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = ingest.RUN_DATE,
    loaded_at: dt.datetime = RUN_TIMESTAMP,
) -> Marts:
    """Staging and marts over every release of a data folder."""
    return marts_from_raw(
        spark,
        ingest.all_raw_claims(spark, data_dir, run_date),
        ingest.all_raw_providers(spark, data_dir, run_date),
        ingest.all_raw_procedures(spark, data_dir, run_date),
        loaded_at,
    )
