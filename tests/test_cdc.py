"""Change-feed reduction and merge, checked against a plain-Python replay."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.operators.cdc import TARGET_VALUES, fold_changes, net_changes
from claimlens.sources.schemas import CLAIM_CHANGES_SCHEMA
from claimlens.streaming.claims_merge import TARGET_SCHEMA

KEYS = [("1000000001", "99213", "O", 2023), ("1000000001", "99213", None, 2023), ("1000000002", "A0428", "F", 2022),
        ("1000000003", "J1100", "O", 2023), ("1000000004", "99214", None, 2021)]


def _image(rng, key):
    npi, code, place, year = key
    amt = Decimal(rng.randint(0, 50000)) / 100
    svc = None if rng.random() < 0.1 else Decimal(rng.randint(1, 900)) / 2
    return (npi, code, place, rng.randint(1, 99), svc, svc, amt, amt, None if rng.random() < 0.1 else amt, amt,
            dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300)), year)


def random_feed(seed, commits=12):
    """Change rows with every pattern a feed holds: updates, reloads, lone inserts and deletes."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for commit in range(1, commits + 1):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=commit)
        for key in rng.sample(KEYS, rng.randint(1, len(KEYS))):
            kind = rng.choice(["insert", "delete", "update", "reload", "flagged_insert"] if commit > 1 else ["insert"])

            def add(action, flag, img):
                nonlocal seq
                seq += 1
                rows.append((*img, action, flag, f"r{seq}", seq, commit, ts))

            if kind == "insert":
                add("INSERT", False, _image(rng, key))
            elif kind == "delete":
                add("DELETE", False, _image(rng, key))
            elif kind == "update":
                add("DELETE", True, _image(rng, key))
                add("INSERT", True, _image(rng, key))
            elif kind == "reload":
                add("DELETE", False, _image(rng, key))
                add("INSERT", False, _image(rng, key))
            else:
                add("INSERT", True, _image(rng, key))
    return rows


def brute_net(rows):
    by = {}
    for r in rows:
        by.setdefault((r[16], r[0], r[1], r[2], r[11]), []).append(r)
    out = {}
    for (commit, *key), group in by.items():
        kept = [r for r in group if not (r[12] == "DELETE" and r[13])]
        if not kept:
            continue
        last = max(kept, key=lambda r: r[15])
        deletes = [r[15] for r in group if r[12] == "DELETE"]
        upd = last[13] or (last[12] == "INSERT" and any(s < last[15] for s in deletes))
        out[(commit, *key)] = (last[12], upd, (last[3], *last[4:11]))
    return out


def brute_apply(target, net):
    state = dict(target)
    for (commit, *key) in sorted(net, key=lambda k: k[0]):
        action, upd, vals = net[(commit, *key)]
        key = tuple(key)
        if action == "INSERT" and upd:
            state[key] = vals
        elif action == "DELETE":
            state.pop(key, None)
        elif key not in state:
            state[key] = vals
    return state


def _feed_df(spark, rows):
    return spark.createDataFrame(rows, CLAIM_CHANGES_SCHEMA)


def _as_state(df):
    return {(r.provider_npi, r.hcpcs_code, r.place_of_service, r.data_year): tuple(r[v] for v in TARGET_VALUES)
            for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_net_changes_match_replay(spark, seed):
    rows = random_feed(seed)
    got = net_changes(_feed_df(spark, rows)).collect()
    want = brute_net(rows)
    assert len(got) == len(want)
    for r in got:
        action, upd, vals = want[(r.commit_version, r.provider_npi, r.hcpcs_code, r.place_of_service, r.data_year)]
        assert (r.action, r.is_update) == (action, upd)
        assert tuple(r[v] for v in TARGET_VALUES) == vals


@pytest.mark.parametrize("seed", [4, 5, 6, 7])
def test_fold_matches_replay_and_ignores_batch_boundaries(spark, seed):
    rows = random_feed(seed)
    net = net_changes(_feed_df(spark, rows))
    empty = spark.createDataFrame([], TARGET_SCHEMA)
    whole, _ = fold_changes(empty, net)
    want = brute_apply({}, brute_net(rows))
    assert _as_state(whole) == want
    cut = random.Random(seed).randint(2, 11)
    first, _ = fold_changes(empty, net.where(F.col("commit_version") <= cut))
    first = spark.createDataFrame(first.collect(), TARGET_SCHEMA)
    second, _ = fold_changes(first, net.where(F.col("commit_version") > cut))
    assert _as_state(second) == want


def test_plain_insert_on_present_key_keeps_row_and_stamp(spark):
    stamp = dt.datetime(2024, 5, 1, 12, 0)
    key = KEYS[0]
    old_vals = (5, Decimal("1.00"), Decimal("1.00"), Decimal("2.00"), Decimal("2.00"), Decimal("2.00"),
                Decimal("2.00"), dt.date(2024, 1, 1))
    target = spark.createDataFrame([(*key, *old_vals, stamp)], TARGET_SCHEMA)
    rng = random.Random(0)
    change = (*_image(rng, key), "INSERT", False, "r1", 1, 9, dt.datetime(2024, 6, 1))
    new, _ = fold_changes(target, net_changes(_feed_df(spark, [change])))
    row = new.collect()[0]
    assert tuple(row[v] for v in TARGET_VALUES) == old_vals
    assert row.stream_processed_at == stamp
