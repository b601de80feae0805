"""Row security, quality checks with planted defects, medians, dedup and the CSV reader."""

import os
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.operators import quality as q
from claimlens.operators.dedup import first_per_key, latest_per_key
from claimlens.plans.security_reports import rls_combined, rls_entity_type, rls_region, user_kpi_cards
from claimlens.sources.flat_file import MissingKeyColumn, read_flat_file, select_with_drift

STAR_SCHEMA = ("claim_key string, provider_npi string, census_region string, entity_type string, "
               "data_year int, total_medicare_payment decimal(22,2)")


def _star(spark):
    rows = [
        ("k1", "p1", "South", "Individual", 2023, Decimal("10.00")),
        ("k2", "p2", "West", "Organization", 2023, Decimal("20.00")),
        ("k3", "p3", "Territory / Other", "Individual", 2022, Decimal("5.00")),
        ("k4", "p4", None, None, 2023, None),
        ("k5", "p1", "South", "Individual", 2022, Decimal("8.00")),
    ]
    return spark.createDataFrame(rows, STAR_SCHEMA)


def _grants(spark, rows, col):
    return spark.createDataFrame(rows, f"user_principal_name string, {col} string")


def test_region_security_normalizes_and_denies_by_default(spark):
    # Names and grants below are made up for the test.
    grants = _grants(spark, [(" Ann@Example.org", "south "), ("ann@example.org", "SOUTH"), ("bob@example.org", "ALL"),
                             ("cy@example.org", "Pacific"), (None, "West")], "allowed_region")
    got = {(r.user_principal_name, r.census_region): (r.visible_rows, r.total_payment)
           for r in rls_region(_star(spark), grants).collect()}
    assert got[("ann@example.org", "South")] == (2, Decimal("18.00"))
    assert ("ann@example.org", "West") not in got
    assert got[("bob@example.org", None)] == (1, None)
    assert got[("bob@example.org", "Territory / Other")] == (1, Decimal("5.00"))
    assert not any(u == "cy@example.org" for u, _ in got)
    assert not any(u is None for u, _ in got)


def test_entity_security(spark):
    grants = _grants(spark, [("a@x.org", "individual"), ("b@x.org", "all")], "allowed_entity_type")
    got = {(r.user_principal_name, r.entity_type): r.visible_rows for r in rls_entity_type(_star(spark), grants).collect()}
    assert got == {("a@x.org", "Individual"): 3, ("b@x.org", "Individual"): 3, ("b@x.org", "Organization"): 1,
                   ("b@x.org", None): 1}


def test_combined_security_is_an_intersection(spark):
    regions = _grants(spark, [("a@x.org", "South"), ("a@x.org", "West"), ("r@x.org", "West")], "allowed_region")
    entities = _grants(spark, [("a@x.org", "Organization"), ("e@x.org", "Individual")], "allowed_entity_type")
    got = {(r.user_principal_name, r.census_region, r.entity_type): r.visible_rows
           for r in rls_combined(_star(spark), regions, entities).collect()}
    assert got == {
        ("a@x.org", "West", "Organization"): 1,
        ("r@x.org", "West", "Organization"): 1,
        ("e@x.org", "South", "Individual"): 2,
        ("e@x.org", "Territory / Other", "Individual"): 1,
    }
    cards = {r.user_principal_name: r for r in user_kpi_cards(_star(spark), regions, entities, 2023).collect()}
    assert cards["e@x.org"].ytd_payment == Decimal("10.00") and cards["e@x.org"].prior_payment == Decimal("13.00")
    assert cards["e@x.org"].total_providers == 1
    assert cards["a@x.org"].ytd_payment == Decimal("20.00") and cards["a@x.org"].prior_payment is None


def test_row_checks_catch_planted_defects(spark):
    rows = [("1234567890", "F", Decimal("10.00")), (None, "O", Decimal("-1.00")), ("12345678901", "x", None),
            ("1234567890", None, Decimal("600000.00"))]
    df = spark.createDataFrame(rows, "npi string, place string, pay decimal(12,2)")
    checks = [q.not_null("npi"), q.accepted_values("place", ["F", "O"]), q.between("pay", 0, 500000),
              q.max_length("npi", 10), q.not_null("pay")]
    got = {(r.check_name, r.column_name): r.failing_rows for r in q.run_row_checks(df, checks).collect()}
    assert got == {("not_null", "npi"): 1, ("accepted_values", "place"): 1, ("between", "pay"): 2,
                   ("max_length", "npi"): 1, ("not_null", "pay"): 1}
    dups = q.duplicate_keys(df.select("npi").union(df.select("npi")), ["npi"]).collect()
    assert {r.key_value: r.occurrences for r in dups}["_null_"] == 2


def test_date_gaps_reports_missing_and_repeated_days(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    gaps = q.date_gaps(spark.createDataFrame([(d,) for d in days], "d date"), "d").collect()
    assert sorted((g.days_between, g.missing_days) for g in gaps) == [(0, -1), (3, 2)]


def test_first_and_latest_per_key(spark):
    rows = [("a", "f2", 1, "late-file"), ("a", "f1", 9, "first"), ("a", "f1", 10, "second"), ("b", "f1", 3, "only")]
    df = spark.createDataFrame(rows, "k string, source_file string, file_line long, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["source_file", "file_line"]).collect()}
    assert got == {"a": "first", "b": "only"}
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["source_file", "file_line"]).collect()}
    assert latest == {"a": "late-file", "b": "only"}


def test_csv_reader_keeps_text_and_file_order(spark, scratch):
    path = os.path.join(scratch, "release_2023.csv")
    # A small made-up release file: BOM, padded headers, a quoted comma, NA and an empty cell.
    lines = ["﻿Rndrng_NPI , HCPCS_Cd,Tot_Srvcs,Extra"]
    for i in range(500):
        lines.append(f'{1000000000 + i},"9921{i % 10}","{"1,234.50" if i == 3 else ("NA" if i == 4 else i)}",x')
    lines.append("1000000999,99213,,y")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_flat_file(spark, path, release_year=2023)
    rows = {r.file_line: r for r in df.collect()}
    assert set(df.columns) >= {"rndrng_npi", "hcpcs_cd", "tot_srvcs", "source_file", "file_line", "release_year"}
    assert sorted(rows) == list(range(2, 503))
    assert rows[2].rndrng_npi == "1000000000" and rows[5].tot_srvcs == "1,234.50" and rows[6].tot_srvcs == "NA"
    assert rows[502].tot_srvcs is None and rows[502].rndrng_npi == "1000000999"
    selected, missing = select_with_drift(df, keep=["file_line"])
    assert "rndrng_prvdr_city" in missing and "extra" not in selected.columns
    try:
        select_with_drift(df.drop("hcpcs_cd"))
    except MissingKeyColumn:
        pass
    else:
        raise AssertionError("a missing key column must be an error")


def test_csv_line_numbers_across_many_splits(spark, scratch):
    path = os.path.join(scratch, "release_split.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("rndrng_npi,hcpcs_cd,tot_srvcs\n")
        for i in range(20000):
            fh.write(f"{1000000000 + i},99213,{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_flat_file(spark, path)
        assert df.rdd.getNumPartitions() > 5
        got = {r.file_line: r.tot_srvcs for r in df.select("file_line", "tot_srvcs").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 2: str(i) for i in range(20000)}


def test_provider_share_scopes(spark):
    from claimlens.plans.reports import provider_share

    rows = [("p1", "Cardiology", "South", Decimal("30.00")), ("p2", "Cardiology", "West", Decimal("10.00")),
            ("p3", "Dermatology", "South", Decimal("60.00")), ("p4", "Dermatology", "South", None)]
    star = spark.createDataFrame(rows, "provider_npi string, specialty string, census_region string, "
                                       "total_medicare_payment decimal(22,2)")
    unsliced = {r.provider_npi: r.provider_share for r in provider_share(star).collect()}
    assert unsliced == {"p1": 0.3, "p2": 0.1, "p3": 0.6, "p4": None}
    sl = {"specialty": ["Cardiology"], "census_region": ["South", "West"]}
    selected = {r.provider_npi: r.provider_share for r in provider_share(star, sl, "selected").collect()}
    assert selected == {"p1": 0.75, "p2": 0.25}
    overall = {r.provider_npi: r.provider_share for r in
               provider_share(star, sl, "all", provider_columns=["specialty"]).collect()}
    assert overall == {"p1": 0.3, "p2": 0.1}


def test_new_keys_keeps_unseen_keys_only(spark):
    from claimlens.operators.dedup import new_keys

    batch = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    seen = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    assert [r.k for r in new_keys(batch, seen, ["k"]).collect()] == ["b"]


def test_period_growth_does_not_skip_missing_periods(spark):
    from claimlens.operators.growth import period_growth

    rows = [("TX", 2020, Decimal("100")), ("TX", 2021, Decimal("150")), ("TX", 2023, Decimal("90")),
            (None, 2021, Decimal("0")), (None, 2022, Decimal("5"))]
    df = spark.createDataFrame(rows, "state string, year int, pay decimal(38,2)")
    got = {(r.state, r.year): r.growth for r in period_growth(df, "year", "pay", by=["state"]).collect()}
    assert got == {("TX", 2020): None, ("TX", 2021): 0.5, ("TX", 2023): None, (None, 2021): None, (None, 2022): None}


def test_payment_runout_carries_each_month_forward(spark):
    from claimlens.plans.payer_reports import payment_runout

    rows = [  # claim, service date, paid, loaded at; made up for this test
        ("a", "2023-01-15", None, "2023-01-20"), ("a", "2023-02-01", 10, "2023-03-02"), ("a", "2023-02-01", 10, "2023-03-02"),
        ("b", "2023-01-31", 5, "2022-12-31"), ("b", "2023-01-31", -2, "2023-03-31"),
        ("c", None, 7, "2023-01-01"), ("c", "2023-01-01", 7, "2023-04-30"), ("d", "2023-04-01", None, "2023-04-02"), ("e", "2023-05-01", 1, "2023-04-02"),
    ]
    versions = spark.createDataFrame(rows, "claim_id string, service_date string, paid_amount int, loaded_at string").selectExpr(
        "claim_id", "date(service_date) service_date", "cast(paid_amount as decimal(12,2)) paid_amount", "cast(loaded_at as timestamp_ntz) loaded_at"
    )
    found = sorted((str(r[0]), *r[1:3], r[3] and int(r[3])) for r in payment_runout(versions).collect())
    assert found == [("2023-01-01", 0, 2, 5), ("2023-01-01", 1, 2, 5), ("2023-01-01", 2, 2, 8), ("2023-01-01", 3, 2, 8), ("2023-04-01", 0, 1, None)]


def test_repeated_values_are_merged_before_any_sort(spark):
    """The pick keeps its rows where values repeat, and no sort sees the repeats."""
    rows = [("a", "x", "f1", 9), ("a", "y", "f1", 3), ("a", "y", "f1", 5), ("a", "x", "f0", 7), ("b", None, "f2", 2), (None, "z", "f2", 1), ("c", "p", "f1", None), ("c", "q", "f1", 0)]
    df = spark.createDataFrame(rows * 3, "k string, v string, source_file string, file_line long")
    order = ["source_file", "file_line"]
    for pick, expected in ((first_per_key, {"a": "x", "b": None, None: "z", "c": "p"}), (latest_per_key, {"a": "x", "b": None, None: "z", "c": "q"})):
        assert {r.k: r.v for r in pick(df, ["k"], order, repeats=True).collect()} == expected
        assert {r.k: r.v for r in pick(df, ["k"], order).collect()} == expected


def test_provider_lines_are_picked_without_sorting_all_lines(spark, sf0001):
    from claimlens.plans import ingest

    for table in (ingest.all_raw_providers, ingest.all_raw_procedures):
        plan = table(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        steps = [line for line in plan.splitlines() if "Aggregate(" in line]
        assert "HashAggregate(" in steps[-1]


def test_large_tables_are_dealt_to_tasks_that_follow_their_rows(spark):
    from claimlens.operators.dealing import dealt

    df = spark.range(5000).select((F.col("id") % 1000).alias("k"))
    out = dealt(df, "k", rows_a_task=100).withColumn("task", F.spark_partition_id())
    tasks = out.groupBy("task").agg(F.count("*").alias("n"), F.collect_set("k").alias("keys")).collect()
    assert len(tasks) > 40 and max(t.n for t in tasks) < 500
    assert sum(len(t.keys) for t in tasks) == 1000 and sum(t.n for t in tasks) == 5000
    assert dealt(df.where("k = 1"), "k", rows_a_task=100).count() == 5
