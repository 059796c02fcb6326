"""Folders that the driver and all executors can reach, for intermediate tables and output files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new folder below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back: later steps neither repeat its work nor
    depend on the executors that did it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that a result is about to replace, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by further columns, given as in SQL."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)
