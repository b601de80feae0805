"""Monthly mart and measures over payer claims, which carry real service dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.growth import period_growth
from claimlens.plans.pipeline import write_mart
from claimlens.plans.published import published_marts
from claimlens.session import run_folder
from claimlens.sources.tables import read_table
from claimlens.streaming.payer_claims import payer_claims_upsert_stream


def payer_monthly_fact(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims, members and amounts per provider and service month, with the provider's state.

    ``claims`` holds one row per claim. Unknown and missing provider ids and months stay, as
    groups of their own.
    """
    month = F.trunc("service_date", "month").alias("service_month")
    per = claims.groupBy("provider_npi", month).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.sum("billed_amount").cast("decimal(38,2)").alias("total_billed"),
        F.sum("paid_amount").cast("decimal(38,2)").alias("total_paid"),
    )
    with_state = per.join(providers.select("provider_npi", "state_abbr"), "provider_npi", "left")
    return with_state.select("provider_npi", "service_month", "state_abbr", *per.columns[2:])


def monthly_payment_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month payment growth per state; a month without claims is a gap (NULL)."""
    dated = fact.where(F.col("service_month").isNotNull())
    per = dated.groupBy("state_abbr", "service_month").agg(F.sum("total_paid").cast("decimal(38,2)").alias("total_payment"))
    index = F.year("service_month") * 12 + F.month("service_month")
    grown = period_growth(per.withColumn("period", index), "period", "total_payment", by=["state_abbr"])
    return grown.select(
        "state_abbr", "service_month", "total_payment",
        F.col("prior_total_payment").alias("prior_payment"), F.col("growth").alias("mom_growth"),
    )


def payment_runout(versions: DataFrame) -> DataFrame:
    """How claims and payments of each service month build up as later versions are loaded.

    ``versions`` holds every loaded version of every claim. ``lag_months`` counts calendar months
    from the service month, and each has a row, also before the first claim is loaded; what was
    loaded even earlier counts at lag 0. Claims are dated by
    their first loaded version and left out if that has no service date.

    Each claim becomes the changes it makes, by month of loading. Only their sums, one row for
    each service month and lag, are then carried forward.
    """
    loaded = F.trunc("loaded_at", "month")
    monthly = versions.where("loaded_at is not null").groupBy("claim_id", loaded.alias("loaded_month")).agg(
        F.max_by("paid_amount", "loaded_at").alias("paid"), F.min_by("service_date", "loaded_at").alias("service_date")
    )
    claim = Window.partitionBy("claim_id").orderBy("loaded_month")
    before = F.lag("paid").over(claim)
    changes = monthly.select(
        F.trunc(F.first("service_date").over(claim), "month").alias("service_month"),
        "loaded_month",
        (F.row_number().over(claim) == 1).cast("int").alias("claims"),
        (F.coalesce("paid", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("paid"),
        (F.col("paid").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("amounts"),
    ).where("service_month is not null")

    def months_since(month):
        return F.months_between(month, "service_month").cast("int")

    lag = F.greatest(F.lit(0), months_since("loaded_month")).alias("lag_months")
    sums = changes.groupBy("service_month", lag).agg(*(F.sum(c).alias(c) for c in ("claims", "paid", "amounts")))
    last = versions.agg(F.trunc(F.max("loaded_at"), "month")).scalar()
    months = sums.select("service_month").distinct().withColumn("lags", months_since(last)).where("lags >= 0")
    every = months.select("service_month", F.explode(F.sequence(F.lit(0), "lags")).alias("lag_months"))
    so_far = Window.partitionBy("service_month").orderBy("lag_months")
    return every.join(sums, ["service_month", "lag_months"], "left").select(
        "service_month",
        "lag_months",
        F.coalesce(F.sum("claims").over(so_far), F.lit(0)).alias("claims_to_date"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("paid").over(so_far)).cast("decimal(38,2)").alias("paid_to_date"),
    )


def unpaid_claims_reserve(runout: DataFrame) -> DataFrame:
    """What is still to be paid for each service month, judged by how earlier months built up.

    ``runout`` is the result of :func:`payment_runout`. Each step from one lag to the next grows
    by the same factor for all months; a month's payments are projected by the steps it has still
    ahead. All tables here have a row for each month, or for each month and lag.
    """
    paid = F.coalesce("paid_to_date", F.lit(0))
    built = runout.select("service_month", "lag_months", paid.alias("paid"))
    month = Window.partitionBy("service_month").orderBy("lag_months")
    steps = built.withColumn("next", F.lead("paid").over(month)).where("next is not null").groupBy("lag_months").agg(
        F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("paid").cast("double")), F.lit(1.0)).alias("step")
    )
    ahead = steps.select(F.col("lag_months").alias("age_months"), F.product("step").over(Window.orderBy(F.desc("lag_months"))).alias("factor"))
    latest = built.groupBy("service_month").agg(F.max("lag_months").alias("age_months"), F.max_by("paid", "lag_months").alias("paid_to_date"))
    growth = F.coalesce("factor", F.lit(1.0))
    expected = F.col("paid_to_date").cast("double") * growth
    return latest.join(ahead, "age_months", "left").select(
        "service_month", "age_months", F.col("paid_to_date").cast("decimal(38,2)").alias("paid_to_date"), growth.alias("growth_factor"),
        F.round(expected, 2).alias("expected_paid"), F.round(expected - F.col("paid_to_date").cast("double"), 2).alias("outstanding"),
    )


def provider_referrals(claims: DataFrame, within: int = 30) -> DataFrame:
    """How many members go on from one provider to another within so many days.

    ``claims`` holds one row per claim. Visits of one member, provider and day count once. A
    visit meets only those of the same span of days and the next, so that a member with a long
    history isn't paired with all of it.
    """
    visits = claims.where("provider_npi is not null and service_date is not null").select(
        "member_id", "provider_npi", F.unix_date("service_date").alias("day")).distinct()
    span = F.floor(F.col("day") / within)
    earlier = visits.select("member_id", F.col("provider_npi").alias("from_npi"), F.col("day").alias("from_day"), F.explode(F.array(span, span + 1)).alias("span"))
    later = visits.select("member_id", F.col("provider_npi").alias("to_npi"), F.col("day").alias("to_day"), span.alias("span"))
    days = F.col("to_day") - F.col("from_day")
    pairs = earlier.join(later, ["member_id", "span"]).where(days.between(1, within) & (F.col("from_npi") != F.col("to_npi")))
    members = pairs.groupBy("from_npi", "to_npi", "member_id").agg(F.min(days).alias("days"))
    return members.groupBy("from_npi", "to_npi").agg(F.count(F.lit(1)).alias("member_count"), F.avg("days").alias("mean_days"))


def claim_outcomes(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """``claims`` with what keeps each from the monthly mart, or ``accepted``."""
    known = providers.select("provider_npi", F.lit(True).alias("known"))
    outcome = (
        F.when(F.col("service_date").isNull(), "no_service_date")
        .when(F.col("provider_npi").isNull(), "no_provider")
        .when(~F.col("provider_npi").rlike("\\A[0-9]{10}\\z"), "malformed_provider")
        .when(F.col("known").isNull(), "unknown_provider")
        .otherwise("accepted")
    )
    return claims.join(known, "provider_npi", "left").select(*claims.columns, outcome.alias("outcome"))


def build_payer_claims(claims: DataFrame, providers: DataFrame, root: str) -> DataFrame:
    """Write accepted claims' monthly mart, the quarantined claims and the counts of outcomes below ``root``.

    Every run judges all claims again, so one whose provider has become known leaves quarantine.
    """
    judged = write_mart(claim_outcomes(claims, providers), root, "payer_claim_outcomes")
    accepted = judged.where("outcome = 'accepted'").drop("outcome")
    write_mart(payer_monthly_fact(accepted, providers), root, "payer_monthly_fact")
    write_mart(judged.where("outcome != 'accepted'"), root, "payer_claims_quarantine")
    write_mart(judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("claims")), root, "payer_outcome_counts")
    return judged


def build_payer_monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the payer claims up to date, write the monthly mart and return it."""
    claims = payer_claims_upsert_stream(spark, data_dir)
    fact = payer_monthly_fact(claims, published_marts(spark, data_dir).dim_providers)
    return write_mart(fact, run_folder(spark, "marts"), "payer_monthly_fact")


def monthly_payment_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_payment_growth(build_payer_monthly_fact(spark, data_dir))


def payment_runout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_runout(read_table(spark, data_dir, "payer_claims"))


def unpaid_claims_reserve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaid_claims_reserve(payment_runout_report(spark, data_dir))


def provider_referrals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_referrals(payer_claims_upsert_stream(spark, data_dir))


def payer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed claims, rebuild the payer marts and return each claim's outcome."""
    claims = payer_claims_upsert_stream(spark, data_dir)
    judged = build_payer_claims(claims, published_marts(spark, data_dir).dim_providers, run_folder(spark, "marts"))
    return judged.select("claim_id", "outcome", "provider_npi", "service_date", "paid_amount")
