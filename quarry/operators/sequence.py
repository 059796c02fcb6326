"""Consecutive ids in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order keys (Spark samples the
boundaries), sorted within each partition, and checkpointed so that partition
contents are fixed even if executors are lost and tasks rerun.  A tiny table
of per-partition counts (one row per partition) then gives each partition its
offset, and each row's id is offset + position in partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def with_consecutive_ids(df: DataFrame, order: list[Column | str], id_col: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... following ``order`` (which must be a total
    order, i.e. end with a unique key)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_row").alias("_seq_first"))
    # One row per partition: bounded by the partition count, not by the data.
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", "_seq_first",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset"))
    out = ranged.join(F.broadcast(offsets), "_seq_part").withColumn(
        id_col, F.col("_seq_offset") + (F.col("_seq_row") - F.col("_seq_first")) + 1)
    return out.drop("_seq_part", "_seq_row", "_seq_first", "_seq_offset")


def running_totals(df: DataFrame, order: list[Column | str], sums: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``<col>_cum`` (inclusive running sum in ``order``) for each column in
    ``sums`` and ``_pos`` (1-based position), without a single-partition
    window: rows are range-partitioned and checkpointed, partition totals
    (one row per partition) give each partition its offsets, and a window
    partitioned by range partition finishes the sums locally."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .withColumn("_rt_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_rt_part").agg(F.count(F.lit(1)).alias("_rt_n"), *[F.sum(c).alias(f"_rt_{c}") for c in sums])
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_rt_part", F.coalesce(F.sum("_rt_n").over(before), F.lit(0)).alias("_rt_off_n"),
        *[F.coalesce(F.sum(f"_rt_{c}").over(before), F.lit(0)).alias(f"_rt_off_{c}") for c in sums])
    local = Window.partitionBy("_rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_rt_part")
    out = out.withColumn("_pos", F.col("_rt_off_n") + F.row_number().over(
        Window.partitionBy("_rt_part").orderBy(*order)))
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.col(f"_rt_off_{c}") + F.sum(c).over(local))
    return out.drop("_rt_part", "_rt_off_n", *[f"_rt_off_{c}" for c in sums])
