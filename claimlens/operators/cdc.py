"""Change data capture: reduce a change feed per commit and fold it into a keyed table.

A change row is an INSERT or DELETE of a row image; an update is a DELETE ("before" half)
and an INSERT sharing a row id, both flagged ``_is_update``. Per commit and key,
:func:`net_changes` keeps the last change, and a plain DELETE followed by a plain INSERT of
one key (a reload) counts as an update.

:func:`fold_changes` applies net changes of any number of commits to a target, in commit
order, with these rules per key: a flagged INSERT replaces the row (or adds it); a DELETE
removes it; a plain INSERT adds the row only when the key is absent. The fold runs per key
with window functions over that key's changes, so its result does not depend on how commits
are grouped into batches, and the target is never scanned row by row on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.sources.schemas import CLAIM_IMAGE_KEY

# Change-feed image columns and their staging names, in output order.
STAGING_NAMES = [
    ("rndrng_npi", "provider_npi"),
    ("hcpcs_cd", "hcpcs_code"),
    ("place_of_srvc", "place_of_service"),
    ("data_year", "data_year"),
    ("tot_benes", "beneficiary_count"),
    ("tot_srvcs", "total_services"),
    ("tot_bene_day_srvcs", "beneficiary_day_svcs"),
    ("avg_sbmtd_chrg", "avg_submitted_charge"),
    ("avg_mdcr_alowd_amt", "avg_medicare_allowed"),
    ("avg_mdcr_pymt_amt", "avg_medicare_payment"),
    ("avg_mdcr_stdzd_amt", "avg_medicare_stdz"),
    ("load_date", "load_date"),
]
TARGET_KEY = ["provider_npi", "hcpcs_code", "place_of_service", "data_year"]
TARGET_VALUES = [new for _, new in STAGING_NAMES if new not in TARGET_KEY]


def key_struct(keys: Sequence[str]) -> Column:
    """The key as one struct column: joins and groups on it treat NULL parts as equal."""
    return F.struct(*[F.col(k) for k in keys])


def net_changes(changes: DataFrame, keys: Sequence[str] = CLAIM_IMAGE_KEY) -> DataFrame:
    """Per commit and key, the last change (before halves dropped), with staging names.

    ``is_update`` is the change's own flag, or true for an INSERT preceded in the same
    commit by a DELETE of the key.
    """
    before_half = (F.col("_action") == "DELETE") & F.col("_is_update")
    image = F.struct(*[F.col(old).alias(new) for old, new in STAGING_NAMES if old not in keys],
                     F.col("_action").alias("action"), F.col("_is_update").alias("flag"), F.col("_seq").alias("seq"))
    per = changes.groupBy("_commit_version", *keys).agg(
        F.max_by(image, F.when(~before_half, F.col("_seq"))).alias("last"),
        F.min(F.when(F.col("_action") == "DELETE", F.col("_seq"))).alias("first_delete"),
    ).where(F.col("last").isNotNull())
    last = F.col("last")
    is_update = last["flag"] | ((last["action"] == "INSERT") & F.coalesce(F.col("first_delete") < last["seq"], F.lit(False)))
    renamed = {old: new for old, new in STAGING_NAMES}
    return per.select(
        F.col("_commit_version").alias("commit_version"),
        *[F.col(k).alias(renamed[k]) for k in keys],
        last["action"].alias("action"),
        is_update.alias("is_update"),
        *[last[new].alias(new) for old, new in STAGING_NAMES if old not in keys],
    )


def fold_changes(
    target: DataFrame,
    net: DataFrame,
    keys: Sequence[str] = TARGET_KEY,
    values: Sequence[str] = TARGET_VALUES,
    stamp_col: str = "stream_processed_at",
    now: Column | None = None,
    settle: Callable[[DataFrame], DataFrame] = lambda states: states,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``net`` (several commits) to ``target``; returns ``(new_target, states)``.

    ``states`` has one row per net change: the key, ``commit_version``, whether the row is
    present after that commit (``present_after``) and before it (``present_before``), and
    the row values after (``v_after``) and before (``v_before``) as structs. It lets a
    caller refresh figures after every commit. Only keys touched by ``net`` are rewritten.
    ``settle`` (a checkpoint, say) is applied to the states before the target is
    derived from them, so that a caller who writes both computes them once.
    """
    now = now if now is not None else F.localtimestamp()
    vals = F.struct(*[F.col(v) for v in values])
    changes = net.select(
        key_struct(keys).alias("_key"), "commit_version", "action", "is_update", vals.alias("_vals")
    )
    touched = changes.select("_key").distinct()
    old = target.select(key_struct(keys).alias("_key"), vals.alias("_vals"), F.col(stamp_col).alias("_stamp"))
    initial = old.join(touched, "_key", "left_semi").select(
        "_key", F.col("_vals").alias("_init_vals"), F.col("_stamp").alias("_init_stamp")
    )
    seq = changes.join(initial, "_key", "left")
    definitive = (F.col("action") == "DELETE") | F.col("is_update")
    plain_insert = (F.col("action") == "INSERT") & ~F.col("is_update")
    by_key = Window.partitionBy("_key").orderBy("commit_version")
    upto = by_key.rowsBetween(Window.unboundedPreceding, 0)
    seq = seq.withColumn("_grp", F.sum(definitive.cast("int")).over(upto))
    in_grp = Window.partitionBy("_key", "_grp").orderBy("commit_version").rowsBetween(Window.unboundedPreceding, 0)
    head = F.first(F.struct(F.col("action"), F.col("is_update"), F.col("_vals")), ignorenulls=False).over(in_grp)
    first_plain = F.first(F.when(plain_insert, F.col("_vals")), ignorenulls=True).over(in_grp)
    seq = seq.withColumn("_head", head).withColumn("_first_plain", first_plain)
    head_is_flagged_insert = (F.col("_head")["action"] == "INSERT") & F.col("_head")["is_update"]
    after = (
        F.when((F.col("_grp") == 0) & F.col("_init_vals").isNotNull(), F.col("_init_vals"))
        .when((F.col("_grp") > 0) & head_is_flagged_insert, F.col("_head")["_vals"])
        .otherwise(F.col("_first_plain"))
    )
    # Whether the state after this change came from a change (so it was written now).
    from_change = ~((F.col("_grp") == 0) & F.col("_init_vals").isNotNull())
    seq = seq.withColumn("v_after", after).withColumn("_from_change", from_change & after.isNotNull())
    seq = seq.withColumn("v_before", F.lag("v_after").over(by_key))
    seq = seq.withColumn(
        "v_before", F.when(F.row_number().over(by_key) == 1, F.col("_init_vals")).otherwise(F.col("v_before"))
    )
    states = seq.select(
        "_key", "commit_version", "v_before", "v_after",
        F.col("v_before").isNotNull().alias("present_before"), F.col("v_after").isNotNull().alias("present_after"),
        "_from_change", "_init_stamp",
    )
    states = settle(states)
    last = states.groupBy("_key").agg(
        F.max_by(F.struct("v_after", "_from_change", "_init_stamp"), F.col("commit_version")).alias("_last")
    )
    finals = last.where(F.col("_last")["v_after"].isNotNull()).select(
        "_key",
        F.col("_last")["v_after"].alias("_vals"),
        F.when(F.col("_last")["_from_change"], now).otherwise(F.col("_last")["_init_stamp"]).alias("_stamp"),
    )
    kept = old.join(touched, "_key", "left_anti")
    merged = kept.unionByName(finals)
    new_target = merged.select(
        *[F.col("_key")[k].alias(k) for k in keys],
        *[F.col("_vals")[v].alias(v) for v in values],
        F.col("_stamp").cast("timestamp_ntz").alias(stamp_col),
    )
    return new_target, states


def upsert_latest(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    mutable: Sequence[str],
    order: str,
    first: str,
) -> DataFrame:
    """Insert new keys; for known keys update only ``mutable`` columns from the latest row.

    Per key, fixed columns come from the row with the smallest ``order``, mutable ones from the
    row with the greatest. The target keeps the smallest ``order`` seen in its column ``first``,
    so the result does not depend on how rows are split into batches. Exact copies are
    interchangeable, and a replayed batch changes nothing.
    """
    cols = target.columns
    fixed = [c for c in cols if c not in (key, first) and c not in mutable]
    touched = batch.select(key).distinct()
    known = target.join(touched, key, "left_semi")
    arrivals = known.unionByName(batch.withColumn(first, F.col(order)).select(*cols))
    merged = arrivals.groupBy(key).agg(
        F.min_by(F.struct(*fixed), F.struct(first, *fixed)).alias("_fixed"),
        F.max_by(F.struct(*mutable), F.struct(order, *mutable)).alias("_mutable"),
        F.min(first).alias(first),
    )
    updated = merged.select(
        key, first, *[F.col("_fixed")[c].alias(c) for c in fixed], *[F.col("_mutable")[c].alias(c) for c in mutable]
    )
    untouched = target.join(touched, key, "left_anti")
    return untouched.unionByName(updated.select(*cols))
