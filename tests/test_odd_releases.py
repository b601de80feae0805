"""Releases with surprises: reordered columns, line ends in cells, gaps in line numbers, new years."""

import datetime as dt
from decimal import Decimal

from claimlens.functions.numeric import is_bad_number, parse_decimal
from claimlens.plans.ingest import first_lines
from claimlens.plans.models import dim_date_covering
from claimlens.sources.flat_file import read_flat_file
from claimlens.sources.schemas import PAYER_CLAIMS_SCHEMA
from claimlens.streaming.payer_claims import PayerClaimsUpsert


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Rndrng_NPI,HCPCS_Cd,Tot_Benes\n1,99213,5\n")
    (tmp_path / "b.csv").write_text("HCPCS_Cd,Rndrng_NPI\n99214,2\n99215,3\n")
    rows = read_flat_file(spark, str(tmp_path)).collect()
    assert {(r.rndrng_npi, r.hcpcs_cd, r.tot_benes, r.source_file, r.file_line) for r in rows} == {
        ("1", "99213", "5", "a.csv", 2), ("2", "99214", None, "b.csv", 2), ("3", "99215", None, "b.csv", 3),
    }


def test_line_ends_inside_quoted_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text('rndrng_npi,hcpcs_desc\n1,"two\nlines"\n2,one\n')
    rows = read_flat_file(spark, str(tmp_path), quoted_newlines=True).collect()
    assert {(r.rndrng_npi, r.hcpcs_desc, r.file_line) for r in rows} == {("1", "two\nlines", 2), ("2", "one", 3)}


def test_trial_load_counts_lines_whatever_their_numbers(spark):
    lines = spark.createDataFrame([("a", n) for n in (2, 3, 9, 10, 11)] + [("b", n) for n in (5, 90)], "source_file string, file_line long")
    for limit in range(9):
        for cell_lines in (1, 4, 1000):
            kept = sorted(tuple(r) for r in first_lines(lines, limit, cell_lines).collect())
            assert kept == sorted(tuple(r) for r in lines.collect())[:limit]


def test_number_followed_by_a_line_end_is_bad(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), (" 12 ",)], "cell string")
    found = cells.select(parse_decimal(cells.cell).alias("n"), is_bad_number(cells.cell).alias("bad")).collect()
    assert [tuple(r) for r in found] == [(Decimal("12.00"), False), (None, True), (Decimal("12.00"), False)]


def test_date_spine_covers_later_facts(spark):
    days = dim_date_covering(spark.createDataFrame([(2021,), (2026,)], "data_year int"))
    assert days.agg({"date_day": "min"}).first()[0] == dt.date(2019, 1, 1)
    assert days.agg({"date_day": "max"}).first()[0] == dt.date(2026, 12, 31)
    assert dim_date_covering(spark.createDataFrame([], "data_year int")).count() == 2192


def test_upsert_does_not_depend_on_batches(spark, tmp_path):
    def row(member, day):
        values = {"claim_id": "c", "member_id": member, "claim_status": f"s{day}", "source_file_name": f"f{day}", "loaded_at": dt.datetime(2024, 1, day)}
        return tuple(values.get(name) for name in PAYER_CLAIMS_SCHEMA.fieldNames())

    newer, older = (spark.createDataFrame([row(*x)], PAYER_CLAIMS_SCHEMA) for x in (("second", 5), ("first", 2)))
    one, two = PayerClaimsUpsert(spark, str(tmp_path / "one")), PayerClaimsUpsert(spark, str(tmp_path / "two"))
    one.apply_batch(newer.union(older), 0)
    for number, batch in ((0, newer), (1, older), (1, older)):
        two.apply_batch(batch, number)
    assert one.target().collect() == two.target().collect()
    assert (one.target().first().member_id, one.target().first().claim_status) == ("first", "s5")
