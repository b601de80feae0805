"""Streams: restart without loss or repeat, replayed batches change nothing, result equals a replay."""

import datetime as dt
import os
import random
from decimal import Decimal

from claimlens.operators.cdc import TARGET_VALUES
from claimlens.sources.schemas import CLAIM_CHANGES_SCHEMA, PAYER_CLAIMS_SCHEMA
from claimlens.streaming.claims_merge import ClaimsMerge, live_view, year_figures
from claimlens.streaming.payer_claims import PayerClaimsUpsert, landing_stream
from tests.test_cdc import brute_apply, brute_net, random_feed


def _write_part(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    return os.path.join(folder, name)


def _landing(spark, rows, schema, folder, part):
    """Land rows as a new file in the landing folder, as a delivery would."""
    tmp = _write_part(spark, rows, schema, folder + "_staging", part)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.replace(os.path.join(tmp, f), os.path.join(folder, f"{part}-{f}"))


def test_merge_stream_restart_and_replay(spark, scratch):
    rows = random_feed(21, commits=10)
    first = [r for r in rows if r[16] <= 6]
    second = [r for r in rows if r[16] > 6]
    source = os.path.join(scratch, "changes")
    job = ClaimsMerge(spark, os.path.join(scratch, "merge"))
    _landing(spark, first, CLAIM_CHANGES_SCHEMA, source, "p1")
    job.run(source, once=True)
    # Restart: new rows landed, the stream resumes from its checkpoint.
    _landing(spark, second, CLAIM_CHANGES_SCHEMA, source, "p2")
    job.run(source, once=True)
    target = job.target()
    want = brute_apply({}, brute_net(rows))
    got = {(r.provider_npi, r.hcpcs_code, r.place_of_service, r.data_year): tuple(r[v] for v in TARGET_VALUES)
           for r in target.collect()}
    assert got == want
    # A third run with nothing new runs no batch.
    before = job.table.batches()
    job.run(source, once=True)
    assert job.table.batches() == before
    # Replaying the last batch rewrites the same content, stamps included.
    last = before[-1]
    first_rows = sorted((tuple(r) for r in job.target().collect()), key=repr)
    replay_input = spark.createDataFrame(second, CLAIM_CHANGES_SCHEMA)
    job.apply_batch(replay_input, last)
    assert sorted((tuple(r) for r in job.target().collect()), key=repr) == first_rows
    # Live figures after the last commit equal the figures of the final target.
    live = {r.data_year: tuple(r) for r in job.live().collect()}
    direct = {r.data_year: tuple(r) for r in live_view(year_figures(job.target())).collect()}
    assert live == direct


def _payer_rows(seed):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(40):
        cid = f"CLM{rng.randint(0, 12):04d}"
        t = base + dt.timedelta(hours=i)
        status = rng.choice(["RECEIVED", "PAID", " paid ", "DENIED", "VOID"])
        rows.append((cid, f"MBR{i}", rng.choice(["1000000001", None, "BAD"]), dt.date(2023, 12, 1), "E11.9 ",
                     Decimal(rng.randint(100, 9999)) / 100, None, Decimal(rng.randint(-500, 9999)) / 100, status,
                     f"feed_{i // 10}.csv", t))
    rows.append(rows[5])  # an exact copy, re-delivered
    return rows


def test_upsert_stream_matches_arrival_order_rules(spark, scratch):
    rows = _payer_rows(3)
    source = os.path.join(scratch, "landing")
    _landing(spark, rows[:20], PAYER_CLAIMS_SCHEMA, source, "p1")
    job = PayerClaimsUpsert(spark, os.path.join(scratch, "upsert"))
    job.run(source, once=True)
    _landing(spark, rows[20:], PAYER_CLAIMS_SCHEMA, source, "p2")
    job.run(source, once=True)
    got = {r.claim_id: tuple(r) for r in job.target().collect()}
    want = {}
    for r in sorted(rows, key=lambda r: r[10]):
        if r[0] not in want:
            want[r[0]] = list(r)
        else:
            want[r[0]][7], want[r[0]][8], want[r[0]][10] = r[7], r[8], r[10]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_landing_stream_exactly_once_across_restart(spark, scratch):
    rows = _payer_rows(4)
    source = os.path.join(scratch, "landing")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _landing(spark, rows[:25], PAYER_CLAIMS_SCHEMA, source, "p1")
    landing_stream(spark, source, sink, ckpt, once=True)
    _landing(spark, rows[25:], PAYER_CLAIMS_SCHEMA, source, "p2")
    landing_stream(spark, source, sink, ckpt, once=True)
    landing_stream(spark, source, sink, ckpt, once=True)
    got = sorted(tuple(r) for r in spark.read.schema(PAYER_CLAIMS_SCHEMA).parquet(sink).collect())
    assert got == sorted(rows)


def _figures(state):
    """Per year: rows, services (NULL when none) and payment in cents (NULL when none)."""
    out = {}
    for key, vals in state.items():
        year = key[3]
        svc, pay = vals[1], vals[5]
        rows, s_sum, s_n, p_sum, p_n = out.get(year, (0, Decimal(0), 0, Decimal(0), 0))
        out[year] = (rows + 1, s_sum + (svc or 0), s_n + (svc is not None), p_sum + (pay * svc if pay is not None and svc is not None else 0),
                     p_n + (pay is not None and svc is not None))
    return {y: (r, s if sn else None, p.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") if pn else None)
            for y, (r, s, sn, p, pn) in out.items() if r > 0}


def test_live_figures_after_every_commit(spark, scratch):
    rows = random_feed(33, commits=9)
    source = os.path.join(scratch, "changes")
    _landing(spark, rows, CLAIM_CHANGES_SCHEMA, source, "p1")
    job = ClaimsMerge(spark, os.path.join(scratch, "live"))
    job.run(source, once=True)
    live = spark.read.parquet(job.live_root + "/batch=*").collect()
    net = brute_net(rows)
    for commit in sorted({r[16] for r in rows}):
        state = brute_apply({}, {k: v for k, v in net.items() if k[0] <= commit})
        want = _figures(state)
        for r in live:
            if r.commit_version != commit:
                continue
            services = r.services_sum if r.services_n > 0 else None
            payment = r.payment_sum.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") if r.payment_n > 0 else None
            if r.row_count == 0:
                assert r.data_year not in want
            else:
                assert want[r.data_year] == (r.row_count, services, payment), (commit, r.data_year)


def _table_rows(spark, folder, name, schema):
    return [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*schema.fieldNames()).collect()]


def test_merge_stream_over_the_change_tables(spark, scratch, data_root):
    from claimlens.sources.tables import table_path

    for folder in [os.path.join(data_root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root, n))]:
        rows = _table_rows(spark, folder, "claim_changes", CLAIM_CHANGES_SCHEMA)
        job = ClaimsMerge(spark, os.path.join(scratch, os.path.basename(folder)))
        job.run(table_path(folder, "claim_changes"), once=True)
        want = brute_apply({}, brute_net(rows))
        got = {(r.provider_npi, r.hcpcs_code, r.place_of_service, r.data_year): tuple(r[v] for v in TARGET_VALUES)
               for r in job.target().collect()}
        assert got == want, os.path.basename(folder)
        live = {r.data_year: (r.row_count, r.total_services, r.total_payment) for r in job.live().collect()}
        assert live == _figures(want), os.path.basename(folder)


def test_merge_stream_on_a_timed_trigger(spark, scratch):
    rows = random_feed(44, commits=5)
    source = os.path.join(scratch, "changes")
    _landing(spark, rows, CLAIM_CHANGES_SCHEMA, source, "p1")
    job = ClaimsMerge(spark, os.path.join(scratch, "timed"))
    query = job.run(source, once=False, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.provider_npi, r.hcpcs_code, r.place_of_service, r.data_year): tuple(r[v] for v in TARGET_VALUES)
           for r in job.target().collect()}
    assert got == brute_apply({}, brute_net(rows))


def test_landing_stream_on_a_timed_trigger_then_on_demand(spark, scratch):
    rows = _payer_rows(5)
    source = os.path.join(scratch, "landing")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _landing(spark, rows[:25], PAYER_CLAIMS_SCHEMA, source, "p1")
    query = landing_stream(spark, source, sink, ckpt, once=False, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _landing(spark, rows[25:], PAYER_CLAIMS_SCHEMA, source, "p2")
    landing_stream(spark, source, sink, ckpt, once=True)
    got = sorted(tuple(r) for r in spark.read.schema(PAYER_CLAIMS_SCHEMA).parquet(sink).collect())
    assert got == sorted(rows)


def test_upsert_stream_on_a_timed_trigger_then_on_demand(spark, scratch):
    rows = _payer_rows(6)
    source = os.path.join(scratch, "landing")
    _landing(spark, rows[:20], PAYER_CLAIMS_SCHEMA, source, "p1")
    job = PayerClaimsUpsert(spark, os.path.join(scratch, "upsert"))
    query = job.run(source, once=False, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _landing(spark, rows[20:], PAYER_CLAIMS_SCHEMA, source, "p2")
    job.run(source, once=True)
    got = {r.claim_id: tuple(r) for r in job.target().collect()}
    want = {}
    for r in sorted(rows, key=lambda r: r[10]):
        if r[0] not in want:
            want[r[0]] = list(r)
        else:
            want[r[0]][7], want[r[0]][8], want[r[0]][10] = r[7], r[8], r[10]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_fact_follows_every_commit(spark, scratch):
    from claimlens.sources.schemas import CLAIM_CHANGES_SCHEMA as schema
    from claimlens.streaming.claims_fact import ClaimsFact, target_measures
    from claimlens.streaming.claims_merge import TARGET_SCHEMA

    rows = random_feed(55, commits=6)
    providers = spark.createDataFrame([(rows[0][0], "TX")], "provider_npi string, state_abbr string")
    job = ClaimsFact(spark, os.path.join(scratch, "fact"), buckets=4)
    states = []
    for batch, commit in enumerate(sorted({r[16] for r in rows})):
        job.apply_batch(spark.createDataFrame([r for r in rows if r[16] == commit], schema), batch)
        state = brute_apply({}, brute_net([r for r in rows if r[16] <= commit]))
        target = spark.createDataFrame([(*k, *v, None) for k, v in state.items()], TARGET_SCHEMA)
        want = {tuple(r) for r in target_measures(target).collect()}
        assert {tuple(r) for r in job.measures.read().collect()} == want
        states.append(want)
    assert any({r[0] for r in a} - {r[0] for r in b} for a, b in zip(states, states[1:]))  # a group vanished
    assert any(r[5] < old[r[0]] for a, b in zip(states, states[1:]) for old in [{x[0]: x[5] or 0 for x in a}] for r in b if r[0] in old and r[5] is not None)
    job.apply_batch(spark.createDataFrame([r for r in rows if r[16] == commit], schema), batch)  # a replay
    assert {tuple(r) for r in job.measures.read().collect()} == want
    assert {r.state_abbr for r in job.fact(providers).collect()} == {"TX", None}


def test_a_batch_writes_only_the_buckets_of_its_keys(spark, scratch):
    job = PayerClaimsUpsert(spark, os.path.join(scratch, "buckets"), buckets=16)
    rows = _payer_rows(7)
    job.apply_batch(spark.createDataFrame(rows, PAYER_CLAIMS_SCHEMA), 0)
    job.apply_batch(spark.createDataFrame(rows[:1], PAYER_CLAIMS_SCHEMA), 1)
    written = [f for f in os.listdir(os.path.join(scratch, "buckets", "target", "batch=1")) if f.startswith("bucket=")]
    assert len(written) == 1 and job.target().count() == len({r[0] for r in rows})


def test_key_register_adds_only_unseen_keys(spark, scratch):
    from claimlens.streaming.key_register import LINE_SCHEMA, KeyRegister

    lines = [("1", "Doe", "A1", "visit", 2020, "a.csv", 3), ("1", "DOE", "A1", None, 2020, "a.csv", 2), ("1 ", None, "a1", "x", 2021, "b.csv", 2),
             ("2", "Roe", "A1", "late", 2021, "b.csv", 3)]
    source = os.path.join(scratch, "lines")
    job = KeyRegister(spark, os.path.join(scratch, "register"))
    for year in (2020, 2021, 2021):  # the last file is delivered again
        _landing(spark, [r for r in lines if r[4] == year], LINE_SCHEMA, source, f"p{year}")
        job.run(source)
    found = sorted(tuple(r) for r in job.register().collect())
    assert found == [("procedure", "A1", None, 2020, "a.csv", 2), ("procedure", "a1", "x", 2021, "b.csv", 2), ("provider", "1", "DOE", 2020, "a.csv", 2),
                     ("provider", "1 ", None, 2021, "b.csv", 2), ("provider", "2", "Roe", 2021, "b.csv", 3)]
