"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``: ``<name>.parquet`` (a file or a folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table; with ``schema`` the columns are selected and checked against it."""
    df = spark.read.parquet(table_path(base_dir, name))
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches a folder for new files. A table delivered as a single file
    is turned into a glob that matches exactly that file, so it can be streamed too.
    """
    local = path[5:] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path
