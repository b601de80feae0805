"""Per-user views of the claims star under row-level security."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio
from claimlens.operators.security import all_users, normalize_grants, visible_cells, visible_rows
from claimlens.plans.published import published_marts
from claimlens.plans.reports import PAYMENT, avg_cost_per_claim, growth_ratio, total_payment, total_providers, total_services
from claimlens.sources.schemas import ENTITY_GRANTS_SCHEMA, REGION_GRANTS_SCHEMA
from claimlens.sources.tables import read_table


def _cells(star: DataFrame, dims: list[str]) -> DataFrame:
    return star.groupBy(*dims).agg(
        F.count(F.lit(1)).cast("bigint").alias("visible_rows"),
        F.sum(PAYMENT).cast("decimal(38,2)").alias("total_payment"),
    )


def rls_region(star: DataFrame, region_grants: DataFrame) -> DataFrame:
    """Per (user, census region): fact rows the user may see and their payment."""
    grants = normalize_grants(region_grants, "allowed_region")
    return visible_cells(_cells(star, ["census_region"]), ["census_region"], [grants])


def rls_entity_type(star: DataFrame, entity_grants: DataFrame) -> DataFrame:
    """Per (user, entity type): fact rows the user may see and their payment."""
    grants = normalize_grants(entity_grants, "allowed_entity_type")
    return visible_cells(_cells(star, ["entity_type"]), ["entity_type"], [grants])


def rls_combined(star: DataFrame, region_grants: DataFrame, entity_grants: DataFrame) -> DataFrame:
    """Per (user, region, entity type); users in both lists see the intersection."""
    regions = normalize_grants(region_grants, "allowed_region")
    entities = normalize_grants(entity_grants, "allowed_entity_type")
    dims = ["census_region", "entity_type"]
    return visible_cells(_cells(star, dims), dims, [regions, entities])


def user_kpi_cards(star: DataFrame, region_grants: DataFrame, entity_grants: DataFrame, year: int) -> DataFrame:
    """Headline cards per user under that user's combined row security.

    Providers are counted per (region, entity type) cell and the counts added: a provider
    lies in exactly one cell, so the sum is the distinct count over the user's view.
    """
    regions = normalize_grants(region_grants, "allowed_region")
    entities = normalize_grants(entity_grants, "allowed_entity_type")
    users = all_users(regions, entities)
    dims = ["census_region", "entity_type"]
    y = F.col("data_year")
    cells = star.groupBy(*dims).agg(
        F.sum(F.when(y == year, F.col(PAYMENT))).alias("ytd"),
        F.sum(F.when(y == year - 1, F.col(PAYMENT))).alias("prior"),
        F.count_distinct(F.when(y == year, F.col("provider_npi"))).alias("providers"),
    )
    seen = visible_cells(cells, dims, [regions, entities])
    per_user = seen.groupBy("user_principal_name").agg(
        F.sum("ytd").cast("decimal(38,2)").alias("ytd_payment"),
        F.sum("prior").cast("decimal(38,2)").alias("prior_payment"),
        F.sum("providers").alias("total_providers"),
    )
    cards = users.join(per_user, "user_principal_name", "left")
    return cards.select(
        "user_principal_name",
        "ytd_payment",
        "prior_payment",
        growth_ratio("ytd_payment", "prior_payment").alias("yoy_growth"),
        F.coalesce(F.col("total_providers"), F.lit(0)).cast("bigint").alias("total_providers"),
    )


def star_for_user(star: DataFrame, user: str, region_grants: DataFrame, entity_grants: DataFrame) -> DataFrame:
    """The star rows one user may see; every report of the star runs on the result."""
    lists = [normalize_grants(region_grants, "allowed_region"), normalize_grants(entity_grants, "allowed_entity_type")]
    return visible_rows(star, user, ["census_region", "entity_type"], lists)


def user_report_pack(star: DataFrame, region_grants: DataFrame, entity_grants: DataFrame, n: int = 10) -> DataFrame:
    """State page and provider ranking of every user, over the rows that user may see.

    The star is aggregated once per state and once per provider, not once per user. A provider
    lies in one (region, entity type) cell, so a user's leading providers are among the ``n``
    leading ones of each visible cell, and provider counts of cells add up.
    """
    lists = [normalize_grants(region_grants, "allowed_region"), normalize_grants(entity_grants, "allowed_entity_type")]
    dims, user = ["census_region", "entity_type"], "user_principal_name"
    measures = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("total_payment", "total_services")]

    cells = star.groupBy(*dims, "state_abbr").agg(total_payment(), total_services(), total_providers())
    seen = visible_cells(cells, dims, lists)
    states = seen.where(F.col("state_abbr").isNotNull()).groupBy(user, F.col("state_abbr").alias("item")).agg(
        *measures, F.sum("total_providers").alias("total_providers")
    )
    states = states.select(
        "*", F.lit("state").alias("report"), F.lit(None).cast("int").alias("rank"),
        F.sum("total_payment").over(Window.partitionBy(user)).alias("divisor"),
    )

    order = [F.desc_nulls_last("total_payment"), F.asc("item")]
    providers = star.groupBy(*dims, F.col("provider_npi").alias("item")).agg(total_payment(), total_services())
    leaders = providers.withColumn("rank", F.row_number().over(Window.partitionBy(*dims).orderBy(*order)))
    leaders = visible_cells(leaders.where(F.col("rank") <= n), dims, lists)
    leaders = leaders.withColumn("rank", F.row_number().over(Window.partitionBy(user).orderBy(*order)))
    visible = seen.groupBy(user).agg(F.sum("total_payment").alias("divisor"))
    leaders = leaders.where(F.col("rank") <= n).join(visible, user).select(
        user, "item", "total_payment", "total_services", F.lit(1).cast("bigint").alias("total_providers"),
        F.lit("provider").alias("report"), "rank", "divisor",
    )
    return states.unionByName(leaders).select(
        user, "report", "item", "rank", "total_providers", "total_payment", "total_services", avg_cost_per_claim(),
        ratio(F.col("total_payment"), F.col("divisor")).alias("payment_share"),
    )


def _grants(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "region_grants", REGION_GRANTS_SCHEMA),
        read_table(spark, data_dir, "entity_grants", ENTITY_GRANTS_SCHEMA),
    )


def rls_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    regions, _ = _grants(spark, data_dir)
    return rls_region(published_marts(spark, data_dir).star(), regions)


def rls_entity_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, entities = _grants(spark, data_dir)
    return rls_entity_type(published_marts(spark, data_dir).star(), entities)


def rls_combined_report(spark: SparkSession, data_dir: str) -> DataFrame:
    regions, entities = _grants(spark, data_dir)
    return rls_combined(published_marts(spark, data_dir).star(), regions, entities)


def user_kpi_cards_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    regions, entities = _grants(spark, data_dir)
    return user_kpi_cards(published_marts(spark, data_dir).star(), regions, entities, year)


def user_report_pack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    regions, entities = _grants(spark, data_dir)
    return user_report_pack(published_marts(spark, data_dir).star(), regions, entities)
