"""One row per key: the first in file order or the latest by year.

Both are aggregates (``min_by``/``max_by`` over a struct of the wanted columns), so Spark
reduces each key inside every map task before the shuffle. A key holding a third of all
rows therefore costs one row per task in the shuffle, not a third of the data in one task.

An aggregate that keeps a struct sorts its input first. Where most rows of a key repeat the same
values, ``repeats`` merges them beforehand by a hash aggregate, so that only the few different
ones are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merge_repeats(df: DataFrame, column: str, use_max: bool) -> DataFrame:
    """One row for all that are equal but for ``column``, with its smallest or greatest value (NULL is smallest)."""
    least = F.when(F.count_if(F.col(column).isNull()) == 0, F.min(column))
    others = [c for c in df.columns if c != column]
    return df.groupBy(*others).agg((F.max(column) if use_max else least).alias(column)).select(*df.columns)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], use_max: bool, repeats: bool) -> DataFrame:
    if repeats:
        df = _merge_repeats(df, order[-1], use_max)
    values = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(payload, ordering) if use_max else F.min_by(payload, ordering)
    picked = df.groupBy(*keys).agg(pick.alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], repeats: bool = False) -> DataFrame:
    """The row with the smallest ``order`` per key (e.g. the first line in file order)."""
    return _pick(df, keys, order, use_max=False, repeats=repeats)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], repeats: bool = False) -> DataFrame:
    """The row with the greatest ``order`` per key (e.g. the latest ``data_year``)."""
    return _pick(df, keys, order, use_max=True, repeats=repeats)


def new_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing`` yet (incremental loads by chunk)."""
    return batch.join(existing.select(*keys).distinct(), list(keys), "left_anti")
