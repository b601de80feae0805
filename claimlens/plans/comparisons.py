"""Comparisons over the claims fact: year against year, provider against peers, then against now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio
from claimlens.plans.models import provider_history
from claimlens.plans.pipeline import write_mart
from claimlens.plans.published import published_marts
from claimlens.session import run_folder

SLICERS = ["data_year", "census_region", "entity_type", "provider_class"]
ALL = "All"
# 2 to this power registers keep distinct counts within about 1 % (standard error).
SKETCH_SIZE = 13


def payment_restatement(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Payment by specialty and state as providers were in each year, and as they are now.

    Each fact row meets the version of its provider that held in its year and the current one;
    both sides are then added up in one pass.
    """
    year = F.col("data_year")
    then = (year >= F.col("valid_from_year")) & (year <= F.coalesce("valid_to_year", year))
    versions = history.select("provider_npi", "valid_from_year", "valid_to_year", "is_current", "specialty", "state_abbr")
    rows = fact.select("provider_npi", "data_year", "total_medicare_payment").join(versions, "provider_npi")
    rows = rows.where(then | F.col("is_current"))

    def figures(side: Column, name: str) -> list[Column]:
        return [
            F.sum(F.when(side, F.col("total_medicare_payment"))).cast("decimal(38,2)").alias(f"payment_{name}"),
            F.count_distinct(F.when(side, F.col("provider_npi"))).alias(f"providers_{name}"),
        ]

    grouped = rows.groupBy("data_year", "specialty", "state_abbr").agg(*figures(then, "then"), *figures(F.col("is_current"), "latest"))
    return grouped.select("data_year", "specialty", "state_abbr", "payment_then", "payment_latest", "providers_then", "providers_latest")


def payment_change_drivers(fact: DataFrame) -> DataFrame:
    """Why payment changed since the year before, per state: lines, services and prices.

    A line is a provider's procedure. Each line's year meets the year before in one grouping, so
    the fact isn't joined with itself.
    """
    lines = fact.where("total_medicare_payment is not null and total_services != 0")
    lines = lines.select("provider_npi", "hcpcs_code", "state_abbr", "data_year", F.col("total_medicare_payment").alias("pay"), F.col("total_services").alias("svc"))
    years = lines.select("data_year").distinct()
    compared = F.broadcast(years.join(years.select((F.col("data_year") + 1).alias("data_year")), "data_year"))  # a row for each year
    none = F.lit(None).cast("decimal(22,2)")
    now = lines.withColumns({"pay_0": none, "svc_0": none})
    before = lines.select("provider_npi", "hcpcs_code", "state_abbr", (F.col("data_year") + 1).alias("data_year"), none.alias("pay"), none.alias("svc"), F.col("pay").alias("pay_0"), F.col("svc").alias("svc_0"))
    both = now.unionByName(before).join(compared, "data_year").groupBy("provider_npi", "hcpcs_code", "state_abbr", "data_year").agg(*[F.max(c).alias(c) for c in ("pay", "svc", "pay_0", "svc_0")])
    pay, svc, pay_0, svc_0 = (F.col(c).cast("double") for c in ("pay", "svc", "pay_0", "svc_0"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    # Sums of doubles differ in their last digits; cutting those first leaves half cents exact.
    effect = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0.0)).cast("decimal(38,6)"), 2).cast("double")
    return both.groupBy("data_year", "state_abbr").agg(
        (total("pay") - total("pay_0")).cast("decimal(38,2)").alias("payment_change"),
        total(F.when(F.col("pay_0").isNull(), F.col("pay"))).alias("entered_payment"),
        (-total(F.when(F.col("pay").isNull(), F.col("pay_0")))).cast("decimal(38,2)").alias("left_payment"),
        effect((svc - svc_0) * pay_0 / svc_0).alias("volume_effect"),
        effect(pay - pay_0 / svc_0 * svc).alias("price_effect"),
    )


def billing_outliers(fact: DataFrame) -> DataFrame:
    """Providers whose average charge lies far above what others charge for the procedure that year.

    The limit is the third quartile plus one and a half times the distance between the quartiles.
    Quartiles count different charges, so a procedure's state grows with its prices, not its rows.
    They stand at quarters of a cent, which four more decimals hold exactly.
    """
    charged = fact.where(F.col("avg_submitted_charge").isNotNull())
    quarters = F.percentile(F.col("avg_submitted_charge").cast("double"), [0.25, 0.5, 0.75])
    peers = charged.groupBy("hcpcs_code", "data_year").agg(F.count(F.lit(1)).alias("peer_count"), quarters.alias("q"))
    first, median, third = (F.round(F.col("q")[i], 4).cast("decimal(24,4)") for i in range(3))
    limits = peers.select("hcpcs_code", "data_year", "peer_count", median.alias("median"), (third + (third - first) * F.lit(1.5).cast("decimal(2,1)")).alias("limit"))
    far = charged.join(limits, ["hcpcs_code", "data_year"]).where(F.col("avg_submitted_charge") > F.col("limit"))
    return far.select(
        "provider_npi", "hcpcs_code", "data_year", "avg_submitted_charge", "peer_count",
        F.col("median").cast("double").alias("median_charge"), F.col("limit").cast("double").alias("upper_limit"),
    )


def cube_cells(star: DataFrame) -> DataFrame:
    """The star reduced to one row for each combination of slicer values, providers as a sketch."""
    return star.groupBy(F.col("data_year").cast("string").alias("data_year"), *SLICERS[1:]).agg(
        F.sum("total_medicare_payment").cast("decimal(38,2)").alias("total_payment"),
        F.sum("total_services").cast("decimal(38,2)").alias("total_services"),
        F.hll_sketch_agg("provider_npi", SKETCH_SIZE).alias("providers"),
    )


def _measures() -> list[Column]:
    payment, services = (F.sum(c).cast("decimal(38,2)") for c in ("total_payment", "total_services"))
    return [
        payment.alias("total_payment"), services.alias("total_services"), ratio(payment, services).alias("avg_cost_per_claim"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("providers")), F.lit(0)).cast("bigint").alias("total_providers"),
    ]


def selection(cells: DataFrame, **values: list[str | None]) -> DataFrame:
    """Measures of one selection, from the cells alone: a list of values for each slicer that filters."""
    for slicer, wanted in values.items():
        named = F.col(slicer).isin([v for v in wanted if v is not None])
        cells = cells.where(F.coalesce(named, F.lit(False)) | (F.col(slicer).isNull() & F.lit(None in wanted)))
    return cells.agg(*_measures())


def dashboard_cube(cells: DataFrame) -> DataFrame:
    """Measures for every combination of one value, or all values, of each slicer."""
    cube = cells.cube(*SLICERS).agg(*_measures(), *[F.grouping(c).alias(f"all_{c}") for c in SLICERS])
    names = [F.when(F.col(f"all_{c}") == 1, ALL).otherwise(F.col(c)).alias(c) for c in SLICERS]
    return cube.select(*names, "total_payment", "total_services", "avg_cost_per_claim", "total_providers")


def payment_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    marts = published_marts(spark, data_dir)
    return payment_restatement(marts.fct_claims, provider_history(marts.stg_providers))


def payment_change_drivers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_change_drivers(published_marts(spark, data_dir).fct_claims)


def billing_outliers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_outliers(published_marts(spark, data_dir).fct_claims)


def dashboard_cube_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of cells and answer every selection of single values from it."""
    cells = write_mart(cube_cells(published_marts(spark, data_dir).star()), run_folder(spark, "marts"), "dashboard_cells")
    return dashboard_cube(cells)
