"""Laws the reports must keep on real data, and independence from the partition count."""

import math

from pyspark.sql import functions as F

from claimlens.plans import reports
from claimlens.plans.models import build_marts


def test_shares_add_up_to_one(spark, sf0001):
    shares = [r.provider_share for r in reports.provider_share_report(spark, sf0001).collect() if r.provider_share]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    states = [r.payment_share for r in reports.state_summary_report(spark, sf0001).collect()]
    assert math.isclose(sum(states), 1.0, rel_tol=1e-9)


def test_label_and_group_totals_add_up(spark, sf0001):
    m = build_marts(spark, sf0001)
    total = m.fct_claims.agg(F.sum("total_medicare_payment")).first()[0]
    labels = reports.top_specialties_with_other(m.star()).agg(F.sum("total_payment")).first()[0]
    by_state_year = reports.total_payment_by_state_year(m.fct_claims).agg(F.sum("total_payment")).first()[0]
    assert labels == total and by_state_year == total


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            m = build_marts(spark, sf0001)
            results.append((sorted(tuple(r) for r in m.fct_claims.collect()),
                            sorted(tuple(r) for r in m.dim_providers.drop("_loaded_at").collect()),
                            [tuple(r) for r in reports.top_combinations(m.star()).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
