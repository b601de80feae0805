"""Row-level security by census region and provider entity type.

Grant lists map users to allowed values or ``ALL``. Names and values are trimmed and compared
ignoring case; several rows of one user add up; a user missing from a list sees nothing
(deny by default). A user in both lists sees the intersection.

The fact is never joined to the grants row by row. It is first aggregated per filter value
(a handful of regions and entity types), and the grants, which are small, are matched
against those aggregates. A provider has exactly one region (its latest state) and one
entity type, so distinct provider counts add up across the cells of a user's view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "all"


def normalize_grants(grants: DataFrame, value_col: str) -> DataFrame:
    """Distinct ``(user, value)`` pairs: trimmed and lower-cased, NULL users dropped."""
    return (
        grants.where(F.col("user_principal_name").isNotNull())
        .select(
            F.lower(F.trim("user_principal_name")).alias("user_principal_name"),
            F.lower(F.trim(value_col)).alias("grant_value"),
        )
        .where(F.col("grant_value").isNotNull())
        .distinct()
    )


def user_filters(*grant_lists: DataFrame) -> DataFrame:
    """One row per user of any normalized grant list: ``grants_0``, ``grants_1``, ... with the
    user's values in each list, NULL for a list the user is not in."""
    filters = None
    for i, grants in enumerate(grant_lists):
        own = grants.groupBy("user_principal_name").agg(F.collect_set("grant_value").alias(f"grants_{i}"))
        filters = own if filters is None else filters.join(own, "user_principal_name", "full")
    return filters


def _allows(granted: Column, value: Column) -> Column:
    """Whether a user's values in a list (NULL: not filtered by it) let ``value`` through."""
    matched = F.array_contains(granted, F.lit(ALL)) | F.array_contains(granted, F.lower(value))
    return granted.isNull() | F.coalesce(matched, F.lit(False))


def visible_cells(cells: DataFrame, dims: Sequence[str], grant_lists: Sequence[DataFrame]) -> DataFrame:
    """Per user, the rows of ``cells`` that the user may see.

    ``cells`` is a small aggregate of the fact by ``dims`` (and maybe more columns);
    ``grant_lists[i]`` is the normalized grant list filtering ``dims[i]``. A user of several
    lists sees the intersection, a user of one only that list's filter.
    """
    allowed = F.lit(True)
    for i, dim in enumerate(dims):
        allowed = allowed & _allows(F.col(f"grants_{i}"), F.col(dim))
    seen = user_filters(*grant_lists).join(F.broadcast(cells), allowed)
    return seen.select("user_principal_name", *cells.columns)


def visible_rows(rows: DataFrame, user: str, dims: Sequence[str], grant_lists: Sequence[DataFrame]) -> DataFrame:
    """The rows one user may see, as a filter that any report can run on.

    The user's grants enter as one scalar subquery per list, so ``rows`` is neither joined nor
    shuffled. A user in none of the lists sees nothing.
    """
    listed, allowed = F.lit(False), F.lit(True)
    for dim, grants in zip(dims, grant_lists):
        own = grants.where(F.col("user_principal_name") == F.lower(F.trim(F.lit(user))))
        values = own.agg(F.collect_set("grant_value").alias("v")).select(F.when(F.size("v") > 0, F.col("v"))).scalar()
        listed = listed | values.isNotNull()
        allowed = allowed & _allows(values, F.col(dim))
    return rows.where(listed & allowed)


def all_users(*grant_lists: DataFrame) -> DataFrame:
    """Distinct normalized users of any of the lists."""
    users = None
    for g in grant_lists:
        u = g.select("user_principal_name")
        users = u if users is None else users.unionByName(u)
    return users.distinct()
