"""Writing result tables.

Every write goes to a new folder below the table's path, so tables that other jobs
or earlier results still read stay whole, also when jobs run at the same time.  A
marker written last makes the new version the current one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(path: str) -> str:
    """A new folder below ``path``; later ones sort after earlier ones."""
    return f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Mark a written version as the current one of the table at ``path``."""
    spark.range(1).select(F.lit(version).alias("version")).write.parquet(f"{path}/current/{version.rpartition('/')[2]}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and read it back."""
    version = new_version(path)
    df.write.parquet(version)
    make_current(df.sparkSession, path, version)
    return df.sparkSession.read.parquet(version)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's current version, None if it was never written."""
    try:
        return spark.read.schema("version string").parquet(f"{path}/current/*").agg(F.max("version")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, None if it was never written."""
    version = current_version(spark, path)
    return version and spark.read.parquet(version)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a stream's batch below ``path``; a replay of the batch supersedes them."""
    attempt = new_version("").strip("/")
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches at ``path``, each from its last attempt."""
    rows = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(path)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))  # one row per batch
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
