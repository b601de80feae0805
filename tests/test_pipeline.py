"""Daily build control flow: which steps run after a failure."""

import os
from claimlens.sources.raw_store import RawStore
from claimlens.sources.schemas import RELEASE_ROWS_SCHEMA, RELEASE_COLUMNS


def _lines(spark, n, place="F"):
    # Made-up release lines for the test.
    rows = []
    for i in range(n):
        cells = {c: None for c in RELEASE_COLUMNS}
        cells.update(
            rndrng_npi=f"{1000000000 + i % 7}", rndrng_prvdr_last_org_name=f"Name{i % 7}", rndrng_prvdr_ent_cd="I",
            rndrng_prvdr_state_abrvtn="TX", rndrng_prvdr_ruca="1.0", rndrng_prvdr_type="Cardiology",
            rndrng_prvdr_mdcr_prtcptg_ind="Y", hcpcs_cd=f"9921{i % 5}", hcpcs_desc="Office visit", hcpcs_drug_ind="N",
            place_of_srvc=place if i % 2 else "O", tot_benes="10", tot_srvcs="12.5", tot_bene_day_srvcs="11",
            avg_sbmtd_chrg="100.00", avg_mdcr_alowd_amt="80.00", avg_mdcr_pymt_amt="60.00", avg_mdcr_stdzd_amt="61.00",
        )
        rows.append((*[cells[c] for c in RELEASE_COLUMNS], 2023, "f.csv", i + 2))
    return spark.createDataFrame(rows, RELEASE_ROWS_SCHEMA)


def _steps(run):
    return {name: status for name, status, _ in run.steps}


def test_csv_release_loads_into_raw_tables(spark, scratch):
    from decimal import Decimal

    from claimlens.plans.ingest import load_release
    from claimlens.sources.flat_file import read_flat_file

    path = os.path.join(scratch, "release_2022.csv")
    # A small made-up release file with padded, upper-case headers and no gender column.
    header = ",".join(f" {c.upper()} " for c in RELEASE_COLUMNS if c != "rndrng_prvdr_gndr")
    lines = [header]
    for i in range(30):
        cells = {c: "" for c in RELEASE_COLUMNS}
        cells.update(rndrng_npi=f"{1000000000 + i % 3}", rndrng_prvdr_last_org_name=f"Org {i % 3}" if i > 2 else "First",
                     hcpcs_cd="J1100", hcpcs_desc="Injection" if i else "Injection, first", place_of_srvc="O",
                     tot_benes="7.5", tot_srvcs="1,234.50" if i == 4 else "3", avg_mdcr_pymt_amt="12.345")
        lines.append(",".join(f'"{cells[c]}"' for c in RELEASE_COLUMNS if c != "rndrng_prvdr_gndr"))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    store = RawStore(spark, os.path.join(scratch, "raw"))
    audits = load_release(read_flat_file(spark, path, release_year=2022), store, 2022)
    assert [(a.table_name, a.rows_before, a.rows_inbound, a.rows_after) for a in audits] == [
        ("claims", -1, 30, 30), ("providers", -1, 3, 3), ("procedures", -1, 1, 1)]
    claims = store.read("claims").collect()
    assert {r.tot_benes for r in claims} == {8}
    assert sum(1 for r in claims if r.tot_srvcs is None) == 1
    assert {r.avg_mdcr_pymt_amt for r in claims} == {Decimal("12.35")}
    providers = {r.rndrng_npi: r for r in store.read("providers").collect()}
    assert providers["1000000000"].rndrng_prvdr_last_org_name == "First"
    assert all(r.rndrng_prvdr_gndr is None for r in providers.values())
    assert store.read("procedures").first().hcpcs_desc == "Injection, first"


def test_date_dimension_follows_the_fact_years(spark):
    import datetime as dt

    from claimlens.plans.models import dim_date, dim_date_for_years

    fact = spark.createDataFrame([(2021,), (2023,), (None,), (2023,)], "data_year int")
    got = dim_date_for_years(fact)
    want = dim_date(spark, dt.date(2021, 1, 1), dt.date(2023, 12, 31))
    assert got.schema == want.schema
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 365 + 365 + 365
    assert dim_date_for_years(spark.createDataFrame([(None,)], "data_year int")).count() == 0


def test_star_table_is_written_when_asked_for(spark, sf0001, scratch):
    from claimlens.plans.models import build_marts
    from claimlens.plans.published import write_marts

    marts = write_marts(spark, build_marts(spark, sf0001), scratch)
    assert os.path.exists(f"{scratch}/fct_claims/_SUCCESS") and not os.path.exists(f"{scratch}/claims_star")
    assert marts.star().count() == marts.fct_claims.count() > 0
    assert os.path.exists(f"{scratch}/claims_star/data_year=2023/_SUCCESS") and marts.star() is marts.star()


def test_release_in_parquet_is_not_kept_in_memory(spark, scratch, monkeypatch):
    from claimlens.plans.ingest import load_release

    path = os.path.join(scratch, "lines.parquet")
    _lines(spark, 40).write.parquet(path)
    lines = spark.read.parquet(path)
    monkeypatch.setattr(type(lines), "persist", lambda *_: (_ for _ in ()).throw(AssertionError("kept")))
    audits = load_release(lines, RawStore(spark, os.path.join(scratch, "raw")), 2023)
    assert {a.table_name: a.rows_inbound for a in audits} == {"claims": 40, "providers": 7, "procedures": 5}
    assert all(a.count_ok for a in audits)
