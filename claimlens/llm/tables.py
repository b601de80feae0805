"""Written intermediate tables and row identities shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the cluster's shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then read files instead of repeating the work, also after executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a written table of ids or the like, marked for broadcast if it has few enough rows.

    Joined with documents, a small table then leaves their texts where they are; a larger one is
    joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def text_key(text: Column) -> Column:
    """Identity of a text: equal for equal texts (128 bits), NULL for NULL."""
    return F.unhex(F.md5(text.cast("binary")))


def column_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores appended while a column of that name exists (in any case)."""
    names = {c.lower() for c in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted
