import itertools
import math

import numpy as np
from pyspark.sql import functions as F
from quarry.operators import splits as spl


def test_largest_remainder_quotas():
    assert spl.largest_remainder_quotas({0: 549, 1: 342}, 179) == {0: 110, 1: 69}
    assert sum(spl.largest_remainder_quotas({0: 5, 1: 5, 2: 1}, 3).values()) == 3


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("pid"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    a = spl.split(df, "pid", "y", 0.2, 42).select("pid", "split")
    b = spl.split(df.repartition(7).orderBy(F.rand(3)), "pid", "y", 0.2, 42).select("pid", "split")
    pa, pb = a.toPandas().sort_values("pid"), b.toPandas().sort_values("pid")
    assert (pa["split"].values == pb["split"].values).all()
    assert (pa["split"] == "test").sum() == 200
    joined = df.join(a, "pid").groupBy("y", "split").count().collect()
    counts = {(r.y, r.split): r["count"] for r in joined}
    assert counts[(1, "test")] == 67 and counts[(0, "test")] == 133


def test_split_changes_with_seed(spark):
    df = spark.range(1, 501).select(F.col("id").alias("pid"))
    a = {r.pid for r in spl.split(df, "pid", None, 0.2, 42).where("split = 'test'").collect()}
    b = {r.pid for r in spl.split(df, "pid", None, 0.2, 7).where("split = 'test'").collect()}
    assert len(a) == len(b) == 100 and a != b


def test_stratified_folds_are_contiguous_and_balanced(spark):
    df = spark.range(1, 24).select(F.col("id").alias("pid"), (F.col("id") % 2).cast("int").alias("y"))
    got = spl.stratified_folds(df, "pid", "y", 5).toPandas()
    for y, g in got.groupby("y"):
        g = g.sort_values("pid")
        sizes = g.groupby("fold").size().tolist()
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        assert g["fold"].is_monotonic_increasing
