"""Dealing rows to tasks by key.

Adaptive execution merges shuffled partitions up to a compressed size. Narrow rows that compress
well then reach a task by the million, and their hash table no longer fits in its memory and is
spilled. Large tables are therefore dealt to a number of tasks that follows their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000


def dealt(df: DataFrame, *keys: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``df`` with equal ``keys`` in one task, and about ``rows_a_task`` rows in each if it has more.

    The rows are counted first, which costs next to nothing for a Parquet table.
    """
    rows = df.count()
    if rows <= rows_a_task:
        return df.repartition(*keys)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_a_task))
    return df.repartition(tasks, *keys)
