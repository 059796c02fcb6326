"""Reproducible train/test splits and cross-validation folds.

Membership depends only on the seed and the row id (a 64-bit hash of both),
never on partitioning or row order.  Exact quotas need each row's rank within
its class in hash order; ranks come from the range-partitioned consecutive
id helper, so no class is ever pulled into a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequence import with_consecutive_ids


def largest_remainder_quotas(counts: dict, total_quota: int) -> dict:
    """Share ``total_quota`` among classes in proportion to ``counts``: floors
    first, then one each to the largest fractional parts (larger class, then
    smaller label, on a tie)."""
    n = sum(counts.values())
    base = {c: (total_quota * k) // n for c, k in counts.items()}
    left = total_quota - sum(base.values())
    order = sorted(counts, key=lambda c: (-((total_quota * counts[c]) % n), -counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def _ranked(df: DataFrame, id_col: str, stratum: str, seed: int) -> DataFrame:
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = with_consecutive_ids(keyed, [F.col(stratum), F.col("_h"), F.col(id_col)], "_gid")
    starts = ranked.groupBy(stratum).agg(F.min("_gid").alias("_start"))
    return ranked.join(F.broadcast(starts), stratum).withColumn(
        "_rank", F.col("_gid") - F.col("_start") + 1).drop("_gid", "_start", "_h")


def split(df: DataFrame, id_col: str, stratum: str | None = None, test_fraction: float = 0.2,
          seed: int = 42, split_col: str = "split") -> DataFrame:
    """Adds ``split`` = 'test' for exactly ceil(test_fraction * n) rows (shared
    among strata by largest remainder), 'train' otherwise."""
    work = df if stratum is not None else df.withColumn("_one", F.lit(0))
    key = stratum if stratum is not None else "_one"
    # One row per class: bounded by the number of classes.
    counts = {r[0]: r[1] for r in work.groupBy(key).count().collect()}
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(round(test_fraction * n, 9)))
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = _ranked(work, id_col, key, seed)
    out = ranked.withColumn(split_col, F.when(F.col("_rank") <= quota[F.col(key)], F.lit("test"))
                            .otherwise(F.lit("train"))).drop("_rank")
    return out.drop("_one") if stratum is None else out


def stratified_folds(train: DataFrame, id_col: str, stratum: str, k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: within each class, rows in id order are cut
    into k contiguous blocks whose sizes differ by at most one, larger first."""
    ranked = with_consecutive_ids(train, [F.col(stratum), F.col(id_col)], "_gid")
    sizes = ranked.groupBy(stratum).agg(F.min("_gid").alias("_start"), F.count(F.lit(1)).alias("_m"))
    r = F.col("_gid") - F.col("_start")
    big = F.floor(F.col("_m") / k) + 1
    n_big = F.col("_m") % k
    small = F.floor(F.col("_m") / k)
    fold = F.when(r < big * n_big, F.floor(r / big)).otherwise(n_big + F.floor((r - big * n_big) / small))
    return ranked.join(F.broadcast(sizes), stratum).withColumn(fold_col, fold.cast("int")).drop(
        "_gid", "_start", "_m")


def shuffled_columns(df: DataFrame, id_col: str, columns: list[str], shuffles: int = 5, seed: int = 42) -> DataFrame:
    """Every row ``shuffles`` times for each of ``columns``, which ``feature`` names: that
    column's values, missing ones included, are shuffled among the rows, the rest stays."""
    turns = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("_turn"))
    turns = turns.withColumn("_h", F.when(F.col("_turn") > 0, F.xxhash64(F.lit(seed), "_turn", id_col)).otherwise(0))
    placed = with_consecutive_ids(turns, ["_turn", "_h", id_col], "_gid").withColumn(
        "_place", F.pmod(F.col("_gid") - 1, F.lit(max(df.count(), 1))))
    rows = placed.where("_turn = 0").select(*df.columns, "_place", F.explode(F.array(*map(F.lit, columns))).alias("feature"))
    givers = placed.where("_turn > 0").select("_place", F.struct(*columns).alias("_new"))
    return rows.join(givers, "_place").select("feature", *[
        F.when(F.col("feature") == c, F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in columns else c for c in df.columns])
