"""Dashboard measures and report tables over the claims star.

Each report is a function of the star (or the fact) and returns a DataFrame; the ``*_report``
style wrappers at the bottom bind them to a data folder. Totals are sums of the fact's
exact decimal amounts; averages per claim are ratios of sums; shares divide by a grand
total computed once as a scalar subquery, so no report gathers rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.geography import OTHER_REGION
from claimlens.functions.numeric import ratio
from claimlens.operators.growth import period_growth
from claimlens.operators.quantiles import approx_median, exact_medians
from claimlens.operators.ranking import top_k
from claimlens.plans.models import Marts

PAYMENT = "total_medicare_payment"


def _sum(col: str, alias: str, dtype: str = "decimal(38,2)") -> Column:
    return F.sum(col).cast(dtype).alias(alias)


def total_payment(alias: str = "total_payment") -> Column:
    """Total Medicare payment (total reimbursement) under the current grouping."""
    return _sum(PAYMENT, alias)


def total_services(alias: str = "total_services") -> Column:
    """Total service units under the current grouping."""
    return _sum("total_services", alias)


def beneficiary_count(alias: str = "beneficiary_count") -> Column:
    """Sum of fact-row maxima: an upper bound, the same person may count more than once."""
    return F.sum("beneficiary_count").cast("bigint").alias(alias)


def total_providers(alias: str = "total_providers") -> Column:
    """Exact number of distinct billing providers."""
    return F.count_distinct("provider_npi").cast("bigint").alias(alias)


def avg_cost_per_claim(payment: str = "total_payment", services: str = "total_services") -> Column:
    """Payment per service unit; NULL when services are zero or NULL."""
    return ratio(F.col(payment), F.col(services)).alias("avg_cost_per_claim")


def grand_total(df: DataFrame, col: str = PAYMENT) -> Column:
    """Sum of ``col`` over all of ``df`` as a scalar subquery (run once, one value)."""
    return df.select(F.sum(col)).scalar()


# Per-dimension tables --------------------------------------------------------------

def state_summary(star: DataFrame, geography: DataFrame) -> DataFrame:
    """Per state: name, region, class, providers, payment, average cost and share."""
    per_state = star.where(F.col("state_abbr").isNotNull()).groupBy("state_abbr").agg(
        total_providers(), total_payment(), total_services()
    )
    geo = geography.select("state_abbr", "state_name", "census_region", "urban_rural_classification")
    joined = per_state.join(geo, "state_abbr", "left")
    return joined.select(
        "state_abbr",
        "state_name",
        "census_region",
        "urban_rural_classification",
        "total_providers",
        "total_payment",
        avg_cost_per_claim(),
        ratio(F.col("total_payment"), grand_total(per_state, "total_payment")).alias("payment_share"),
    )


def state_drilldown(star: DataFrame, state: str) -> DataFrame:
    """Providers billing in one state with their services, payment and average cost."""
    rows = star.where(F.col("state_abbr") == state)
    # Name, specialty and city depend on the provider alone: grouping by them adds no groups
    # and keeps the aggregation hash-based.
    per = rows.groupBy("provider_npi", "provider_name", "specialty", "city").agg(total_services(), total_payment())
    return per.select(
        "provider_npi", "provider_name", "specialty", "city", "total_services", "total_payment",
        avg_cost_per_claim(),
    )


def specialty_summary(star: DataFrame) -> DataFrame:
    """Services against average cost per claim, by specialty."""
    per = star.groupBy("specialty").agg(total_services(), total_payment())
    return per.select("specialty", "total_services", "total_payment", avg_cost_per_claim())


def fact_medians(fact: DataFrame) -> DataFrame:
    """Exact medians of fact-row services and average payments (one row)."""
    both = exact_medians(fact, ["total_services", "avg_medicare_payment"])
    return both.select(
        F.col("total_services").alias("median_services"), F.col("avg_medicare_payment").alias("median_avg_payment")
    )


def approx_fact_medians(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians for very large facts; rank error at most 1/accuracy of the count."""
    return fact.agg(
        approx_median(F.col("total_services"), accuracy).alias("median_services"),
        approx_median(F.col("avg_medicare_payment"), accuracy).alias("median_avg_payment"),
    )


def cost_volume_quadrants(star: DataFrame, medians: DataFrame) -> DataFrame:
    """Each provider-procedure point labelled high or low volume and cost against the medians."""
    points = star.groupBy("provider_npi", "hcpcs_code", "specialty").agg(total_services(), total_payment())
    # Both medians come from one global aggregate (exactly one row), fetched in a single job.
    med_services, med_payment = medians.select("median_services", "median_avg_payment").first()
    avg = ratio(F.col("total_payment"), F.col("total_services"))
    volume = F.when(F.col("total_services") > med_services, "High").otherwise("Low")
    cost = F.when(F.col("avg_cost_per_claim") > med_payment, "high").otherwise("low")
    return points.withColumn("avg_cost_per_claim", avg).select(
        "provider_npi",
        "hcpcs_code",
        "specialty",
        "total_services",
        "avg_cost_per_claim",
        F.concat(volume, F.lit(" services, "), cost, F.lit(" cost")).alias("quadrant"),
    )


def _monthly_running(star: DataFrame, dates: DataFrame, period_col: str, label_cols: Sequence[str]) -> DataFrame:
    """Payment summed from the start of ``period_col`` (calendar or fiscal year) per spine month.

    Fact payments are first summed per month of their date (a handful of rows), then a
    running sum within each period runs over the 72 spine months.
    """
    months = dates.groupBy(*label_cols).agg(F.max("date_day").alias("month_end"))
    per_day = star.groupBy("date_key").agg(F.sum(PAYMENT).alias("day_payment"), F.count(F.lit(1)).alias("rows"))
    dated = per_day.join(
        F.broadcast(dates.select(F.col("date_day").alias("date_key"), *label_cols)), "date_key"
    )
    per_month = dated.groupBy(*label_cols).agg(F.sum("day_payment").alias("m_payment"), F.sum("rows").alias("m_rows"))
    from pyspark.sql import Window

    order = "year_month" if "year_month" in label_cols else "month_of_year"
    w = Window.partitionBy(period_col).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(per_month, list(label_cols), "left")
    return filled.withColumn("running", F.sum("m_payment").over(w)).withColumn(
        "running_rows", F.sum(F.coalesce(F.col("m_rows"), F.lit(0))).over(w)
    )


def ytd_payment(star: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar year-to-date payment per spine month, restarting every January."""
    run = _monthly_running(star, dates, "year", ["year", "month_of_year"])
    return run.select(
        F.col("year").cast("int"),
        F.col("month_of_year").cast("int"),
        F.when(F.col("running_rows") > 0, F.col("running")).cast("decimal(38,2)").alias("ytd_payment"),
    )


def fiscal_ytd_payment(star: DataFrame, dates: DataFrame) -> DataFrame:
    """Fiscal year-to-date payment per spine month; the fiscal year ends September 30."""
    run = _monthly_running(star, dates, "fiscal_year", ["year_month", "fiscal_year"])
    return run.select(
        "year_month",
        F.col("fiscal_year").cast("int"),
        F.when(F.col("running_rows") > 0, F.col("running")).cast("decimal(38,2)").alias("fiscal_ytd_payment"),
    )


def payment_growth(fact: DataFrame) -> DataFrame:
    """Year-over-year payment growth per state; a missing prior year gives NULL, not a skip."""
    per = fact.groupBy("state_abbr", "data_year").agg(total_payment())
    grown = period_growth(per, "data_year", "total_payment", by=["state_abbr"])
    return grown.select(
        "state_abbr", F.col("data_year").cast("int"), "total_payment",
        F.col("prior_total_payment").alias("prior_payment"), F.col("growth").alias("yoy_growth"),
    )


def provider_share(
    fact: DataFrame, slicers: Mapping[str, Sequence] | None = None, scope: str = "all", provider_columns=()
) -> DataFrame:
    """Each provider's share of payment.

    Providers are those left by ``slicers``. With ``scope='all'`` the denominator drops the
    slicers on provider columns (``provider_columns``) and keeps the others, as a share of
    the total with provider filters removed; with ``scope='selected'`` it is the total of
    the sliced rows, so shares add up to one within the selection.
    """
    slicers = dict(slicers or {})
    rows = slice_star(fact, slicers)
    if scope == "selected":
        base = rows
    elif scope == "all":
        base = slice_star(fact, {k: v for k, v in slicers.items() if k not in set(provider_columns)})
    else:
        raise ValueError("scope must be 'all' or 'selected'")
    per = rows.groupBy("provider_npi").agg(total_payment())
    return per.select(
        "provider_npi", "total_payment", ratio(F.col("total_payment"), grand_total(base)).alias("provider_share")
    )


def slice_star(star: DataFrame, slicers: Mapping[str, Sequence]) -> DataFrame:
    """Multi-select slicers: OR within a slicer, AND across; NULL matches nothing."""
    for col, values in slicers.items():
        star = star.where(F.col(col).isin(list(values)))
    return star


def sliced_measures(star: DataFrame, slicers: Mapping[str, Sequence]) -> DataFrame:
    """Dashboard measures by specialty under the given slicers."""
    per = slice_star(star, slicers).groupBy("specialty").agg(total_payment(), total_services(), total_providers())
    return per.select("specialty", "total_payment", "total_services", "total_providers", avg_cost_per_claim())


def search_providers(providers: DataFrame, text: str) -> DataFrame:
    """Providers whose display name contains ``text``, ignoring case (no trimming)."""
    hit = F.lower(F.col("provider_name")).contains(text.lower())
    return providers.where(hit).select("provider_npi", "provider_name", "specialty", "city", "state_abbr")


def provider_detail(providers: DataFrame, npi: str) -> DataFrame:
    """The detail card of one provider (no row when the NPI is unknown)."""
    return providers.where(F.col("provider_npi") == npi).select(
        "provider_npi", "provider_name", "credentials", "specialty", "entity_type",
        "urban_rural_classification", "medicare_participating_ind", "city", "zip5",
    )


def mainland_region_payment(star: DataFrame) -> DataFrame:
    """Payment and providers per census region, territories and unknown codes excluded."""
    kept = star.where(F.col("census_region").isNull() | (F.col("census_region") != OTHER_REGION))
    return kept.groupBy("census_region").agg(total_payment(), total_providers())


def total_payment_by_state_year(fact: DataFrame) -> DataFrame:
    """Total Medicare payment per state and year; a NULL state is its own group."""
    return fact.groupBy("state_abbr", F.col("data_year").cast("int").alias("data_year")).agg(total_payment())


def total_services_by_category(star: DataFrame) -> DataFrame:
    """Total service units per procedure category."""
    return star.groupBy("hcpcs_category").agg(total_services())


def beneficiaries_by_specialty(star: DataFrame) -> DataFrame:
    """Sum of fact-row beneficiary maxima per specialty (an upper bound)."""
    return star.groupBy("specialty").agg(beneficiary_count())


def distinct_providers_by_region(star: DataFrame) -> DataFrame:
    """Exact distinct billing providers per census region."""
    return star.groupBy("census_region").agg(total_providers())


def claim_count_by_year(fact: DataFrame) -> DataFrame:
    """Claim rows (provider, procedure and year aggregates) per year; the fact's key is unique."""
    return fact.groupBy(F.col("data_year").cast("int").alias("data_year")).agg(
        F.count("claim_key").cast("bigint").alias("claim_count")
    )


def avg_cost_by_procedure(fact: DataFrame) -> DataFrame:
    """Payment, services and payment per service for each procedure code."""
    per = fact.groupBy("hcpcs_code").agg(total_payment(), total_services())
    return per.select("hcpcs_code", "total_payment", "total_services", avg_cost_per_claim())


def provider_cost_index(star: DataFrame) -> DataFrame:
    """Each provider's payment against what the same services cost at average prices.

    The price of a procedure is its payment per service over all providers in a year. An index
    above one means dearer than the average for the same mix of services.
    """
    rows = star.where(F.col(PAYMENT).isNotNull() & F.col("total_services").isNotNull())
    code = ["hcpcs_code", "data_year"]
    prices = rows.groupBy(*code).agg(total_payment("_paid"), total_services("_units")).where(F.col("_units") != 0)
    priced = rows.join(prices.select(*code, ratio(F.col("_paid"), F.col("_units")).alias("_price")), code)
    per = priced.groupBy("provider_npi", "specialty").agg(
        total_payment(), F.sum(F.col("total_services").cast("double") * F.col("_price")).alias("expected_payment")
    )
    return per.select("*", ratio(F.col("total_payment"), F.col("expected_payment")).alias("cost_index"))


def kpi_cards(star: DataFrame, year: int) -> DataFrame:
    """Headline cards: year-to-date payment, growth over the prior year, distinct providers."""
    y = F.col("data_year")
    cards = star.where(y.isin(year - 1, year)).agg(
        F.sum(F.when(y == year, F.col(PAYMENT))).cast("decimal(38,2)").alias("ytd_payment"),
        F.sum(F.when(y == year - 1, F.col(PAYMENT))).cast("decimal(38,2)").alias("prior_payment"),
        F.count_distinct(F.when(y == year, F.col("provider_npi"))).cast("bigint").alias("total_providers"),
    )
    return cards.select(
        F.lit(year).cast("int").alias("year"),
        "ytd_payment",
        "prior_payment",
        growth_ratio("ytd_payment", "prior_payment").alias("yoy_growth"),
        "total_providers",
    )


def growth_ratio(current: str, prior: str) -> Column:
    """(current - prior) / prior; NULL when prior is NULL or zero or current is NULL."""
    return F.when(F.col(prior) != 0, ratio(F.col(current) - F.col(prior), F.col(prior)))


def annual_trend(star: DataFrame, dates: DataFrame) -> DataFrame:
    """Payment and beneficiaries per calendar year of the date spine."""
    spine = F.broadcast(dates.select(F.col("date_day").alias("date_key"), F.col("year").alias("spine_year")))
    joined = star.join(spine, "date_key")
    return joined.groupBy(F.col("spine_year").cast("int").alias("year")).agg(total_payment(), beneficiary_count())


# Ranked tables ----------------------------------------------------------------------

def top_procedures(star: DataFrame, n: int = 10) -> DataFrame:
    """Procedure descriptions (not codes) with the highest payment."""
    per = star.groupBy("hcpcs_description").agg(
        total_payment(), total_services(), beneficiary_count(), F.min("hcpcs_category").alias("hcpcs_category")
    )
    return top_k(per, [F.desc_nulls_last("total_payment"), F.asc_nulls_last("hcpcs_description")], n)


def _provider_table(star: DataFrame) -> DataFrame:
    """Per provider: payment, services, average cost and share of all payment."""
    per = star.groupBy("provider_npi", "provider_name", "specialty").agg(total_payment(), total_services())
    return per.select(
        "provider_npi", "provider_name", "specialty", "total_payment", "total_services", avg_cost_per_claim(),
        ratio(F.col("total_payment"), grand_total(star)).alias("provider_share"),
    )


def top_providers(star: DataFrame, n: int = 10) -> DataFrame:
    """Providers with the highest payment, with services, average cost and share."""
    return top_k(_provider_table(star), [F.desc_nulls_last("total_payment"), F.asc("provider_npi")], n)


def bottom_providers(star: DataFrame, n: int = 10) -> DataFrame:
    """Providers with the lowest payment (negative totals first, NULL last)."""
    return top_k(_provider_table(star), [F.asc_nulls_last("total_payment"), F.asc("provider_npi")], n)


def top_specialties(star: DataFrame, n: int = 10) -> DataFrame:
    """Specialties with the highest payment, with distinct provider counts."""
    per = star.groupBy("specialty").agg(total_payment(), total_providers())
    return top_k(per, [F.desc_nulls_last("total_payment"), F.asc_nulls_last("specialty")], n)


def top_combinations(star: DataFrame, n: int = 20) -> DataFrame:
    """Specialty, procedure and census region combinations receiving the most payment."""
    # The description depends on the code alone (one dimension row per code).
    per = star.groupBy("specialty", "hcpcs_code", "census_region", "hcpcs_description").agg(
        total_payment(), total_services()
    )
    per = per.select("specialty", "hcpcs_code", "hcpcs_description", "census_region", "total_payment", "total_services")
    order = [
        F.desc_nulls_last("total_payment"),
        F.asc_nulls_last("specialty"),
        F.asc_nulls_last("hcpcs_code"),
        F.asc_nulls_last("census_region"),
    ]
    return top_k(per, order, n)


def top_specialties_with_other(star: DataFrame, n: int = 8) -> DataFrame:
    """The top ``n`` specialties by payment keep their name; the rest fold into ``Other``."""
    per = star.groupBy("specialty").agg(F.sum(PAYMENT).alias("payment"))
    leaders = top_k(per, [F.desc_nulls_last("payment"), F.asc_nulls_last("specialty")], n, rank_col=None)
    # At most n rows: a fixed-size broadcast.
    marked = per.join(
        F.broadcast(leaders.select(F.col("specialty").alias("lead"), F.lit(True).alias("is_lead"))),
        F.col("specialty").eqNullSafe(F.col("lead")),
        "left",
    )
    label = F.when(F.col("is_lead"), F.col("specialty")).otherwise(F.lit("Other"))
    return marked.groupBy(label.alias("label")).agg(
        F.sum("payment").cast("decimal(38,2)").alias("total_payment"),
        F.count(F.lit(1)).cast("bigint").alias("specialty_count"),
    )


def top_points(star: DataFrame, n: int = 10_000) -> DataFrame:
    """Scatter cap: the provider-procedure points with the highest payment."""
    per = star.groupBy("provider_npi", "hcpcs_code").agg(total_payment(), total_services())
    per = per.select("provider_npi", "hcpcs_code", "total_payment", "total_services", avg_cost_per_claim())
    return top_k(per, [F.desc_nulls_last("total_payment"), F.asc("provider_npi"), F.asc("hcpcs_code")], n, None)


def preview_rows(providers: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` provider dimension rows for a quick look (unordered)."""
    return providers.select(
        "provider_npi", "provider_name", "entity_type", "specialty", "state_abbr", "urban_rural_classification"
    ).limit(n)


# Jobs over a data folder -------------------------------------------------------------------

def _marts(spark: SparkSession, data_dir: str) -> Marts:
    """Published marts of the folder (built once per input version)."""
    from claimlens.plans.published import published_marts

    return published_marts(spark, data_dir)


def state_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _marts(spark, data_dir)
    return state_summary(m.star(), m.dim_geography)


def state_drilldown_report(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    return state_drilldown(_marts(spark, data_dir).star(), state)


def specialty_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return specialty_summary(_marts(spark, data_dir).star())


def cost_volume_quadrants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _marts(spark, data_dir)
    return cost_volume_quadrants(m.star(), fact_medians(m.fct_claims))


def ytd_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _marts(spark, data_dir)
    return ytd_payment(m.star(), m.dim_date)


def fiscal_ytd_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _marts(spark, data_dir)
    return fiscal_ytd_payment(m.star(), m.dim_date)


def payment_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_growth(_marts(spark, data_dir).fct_claims)


def provider_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_share(_marts(spark, data_dir).fct_claims)


DEFAULT_SLICERS = {
    "data_year": [2022, 2023],
    "census_region": ["South", "West"],
    "entity_type": ["Individual"],
    "provider_class": ["Metropolitan", "Micropolitan"],
}


def sliced_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliced_measures(_marts(spark, data_dir).star(), DEFAULT_SLICERS)


def search_providers_report(spark: SparkSession, data_dir: str, text: str = "VEL") -> DataFrame:
    return search_providers(_marts(spark, data_dir).dim_providers, text)


def provider_detail_report(spark: SparkSession, data_dir: str, npi: str = "2400000013") -> DataFrame:
    return provider_detail(_marts(spark, data_dir).dim_providers, npi)


def mainland_region_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mainland_region_payment(_marts(spark, data_dir).star())


def total_payment_by_state_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_payment_by_state_year(_marts(spark, data_dir).fct_claims)


def total_services_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_services_by_category(_marts(spark, data_dir).star())


def beneficiaries_by_specialty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return beneficiaries_by_specialty(_marts(spark, data_dir).star())


def distinct_providers_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_providers_by_region(_marts(spark, data_dir).star())


def claim_count_by_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_count_by_year(_marts(spark, data_dir).fct_claims)


def avg_cost_by_procedure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_cost_by_procedure(_marts(spark, data_dir).fct_claims)


def fact_medians_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_medians(_marts(spark, data_dir).fct_claims)


def approx_fact_medians_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fact_medians(_marts(spark, data_dir).fct_claims)


def kpi_cards_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return kpi_cards(_marts(spark, data_dir).star(), year)


def annual_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _marts(spark, data_dir)
    return annual_trend(m.star(), m.dim_date)


def top_procedures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_procedures(_marts(spark, data_dir).star())


def top_providers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_providers(_marts(spark, data_dir).star())


def bottom_providers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bottom_providers(_marts(spark, data_dir).star())


def top_specialties_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_specialties(_marts(spark, data_dir).star())


def top_combinations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_combinations(_marts(spark, data_dir).star())


def top_specialties_with_other_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_specialties_with_other(_marts(spark, data_dir).star())


def top_points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_points(_marts(spark, data_dir).star())


def preview_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(_marts(spark, data_dir).dim_providers)


def claims_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marts(spark, data_dir).star()


def provider_share_in_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's share of payment within the default slicer selection (adds up to one)."""
    return provider_share(_marts(spark, data_dir).star(), DEFAULT_SLICERS, scope="selected")


def provider_cost_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_cost_index(_marts(spark, data_dir).star())
