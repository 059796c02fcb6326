"""Forests against a plain tree search, in pieces of any size, and after saving."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators.models import random_forest, score


@pytest.fixture(scope="module")
def rows(spark):
    made = spark.range(600).select((F.col("id") % 7).alias("a"), (F.xxhash64("id") % 40).alias("b"), (F.xxhash64("id", F.lit(1)) % 1000 / 9).alias("c"))
    noise = F.xxhash64("a", "b", "c") % 5 == 0
    return made.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in "abc"])).alias("features"),
                       ((F.col("a") * 5 > F.col("b")) != noise).cast("double").alias("label"))


def _scores(model, rows):
    found = model.transform(rows).select(vector_to_array("features").alias("x"), "label", vector_to_array("probability")[1].alias("p"))
    return sorted((tuple(r.x), r.label, r.p) for r in found.collect())


def test_trees_grow_until_all_rows_are_told_apart(spark):
    """A chain of rows that takes one level for each: far deeper than 30 levels."""
    n = 200
    codes, label = np.arange(n, dtype=np.uint8)[None], (np.arange(n) % 2).astype(np.uint8)
    tree = forests.grow(codes, label, 3.0 ** np.arange(n) / 3.0 ** 100, np.uint64(1), 1, np.inf)
    *steps, at = [a.copy() for a in tree.steps(codes.T, np.zeros(n, int))]
    assert len(steps) > 30 and np.array_equal(tree.share[at] * forests.SHARE, label)


def test_a_split_is_the_purest(spark):
    rng = np.random.default_rng(5)
    node, code = np.sort(rng.integers(0, 4, 300)), rng.integers(0, 9, 300)
    weight, label = rng.integers(1, 4, 300).astype(float), rng.integers(0, 2, 300)
    score, at = forests.best_splits(node, code, weight, weight * label)
    for i in range(4):
        def purity(rows):
            w, p = weight[rows].sum(), (weight * label)[rows].sum()
            return (p * p + (w - p) ** 2) / w
        expected = [purity((node == i) & (code <= c)) + purity((node == i) & (code > c)) for c in range(8)]
        assert score[i] == pytest.approx(max(expected)) and at[i] == np.argmax(expected)


def test_pieces_make_the_same_trees(rows, monkeypatch):
    """However few rows a task may grow, and however rows are spread, trees are the same."""
    whole = _scores(random_forest(5).fit(rows), rows)
    monkeypatch.setattr(forests, "TASK_ROWS", 40)
    monkeypatch.setattr(forests, "NODES_AT_ONCE", 12)
    assert _scores(random_forest(5).fit(rows.repartition(7)), rows) == whole
    right = np.mean([(p > 0.5) == (label > 0.5) for _, label, p in whole])
    assert right > 0.9


def test_saved_forests_score_the_same(rows, tmp_path):
    model = random_forest(4, 5, seed=3).fit(rows)
    PipelineModel(stages=[model]).save(str(tmp_path / "forest"))
    assert _scores(PipelineModel.load(str(tmp_path / "forest")), rows) == _scores(model, rows)


def test_samples_hold_rows_as_often_as_the_table_on_average():
    hashes = np.arange(40_000, dtype=np.int64).view(np.uint64)
    for n in (1, 3, 400):
        times = forests.bootstrap(hashes, np.full(len(hashes), n), np.uint64(9))
        assert times.mean() == pytest.approx(n, rel=0.03) and times.var() == pytest.approx(n, rel=0.05)


def test_rows_of_one_file_are_scored_by_several_tasks(spark, rows):
    model = PipelineModel(stages=[random_forest(2, 3).fit(rows)])
    many = rows.crossJoin(spark.range(50)).coalesce(1)
    scored = score(model, many, ["label"])
    assert scored.rdd.getNumPartitions() == 3 and scored.count() == 30_000
