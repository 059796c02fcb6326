"""Model pipelines on MLlib: preprocessing plus a classifier or regressor,
scoring, tree description and grid search."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import TabularPreprocessor
from quarry.operators.forests import MAX_BINS, ForestModel, RandomForest, busy_tasks

NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL = ["sex", "embarked"]
REGRESSION_NUMERIC = ["pclass", "age", "sibsp", "parch", "survived"]


def preprocessor(numeric=None, categorical=None, array_col: str = "") -> TabularPreprocessor:
    return TabularPreprocessor(numericCols=numeric or NUMERIC, categoricalCols=categorical or CATEGORICAL,
                               outputCol="features", arrayCol=array_col)


def logistic_regression(n_train: int, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression minimising sum(log loss) + 1/2 ||w||^2 (C = 1):
    MLlib averages the loss, so the same objective is regParam = 1/n with
    unstandardised coefficients; the intercept is not penalised."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1),
                              elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-10)


def decision_tree(max_depth: int = 4, min_leaf: int = 10, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  minInstancesPerNode=min_leaf, impurity="gini", maxBins=MAX_BINS, seed=seed)


def random_forest(n_trees: int = 200, max_depth: int | None = None, max_features: int = 2, seed: int = 42,
                  weight_col: str | None = None, bootstrap: bool = True, probability_col: str = "probability",
                  points: list[list[float]] | None = None) -> RandomForest:
    return RandomForest(n_trees, max_depth, max_features, seed, weight_col, bootstrap, probability_col, points)


def with_label(df: DataFrame, label: str = "survived") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit_pipeline(train: DataFrame, model, numeric=None, categorical=None) -> PipelineModel:
    return Pipeline(stages=[preprocessor(numeric, categorical), model]).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability and a 0/1 prediction (1 when probability > 0.5)."""
    if any(isinstance(stage, ForestModel) for stage in model.stages):
        df = df.repartition(busy_tasks(df))
    out = model.transform(df)
    prob = vector_to_array("probability")[1]
    return out.select(*keep, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


def tree_node_table(spark, tree_path: str, feature_names: list[str], max_depth: int) -> DataFrame:
    """Node table of a saved decision tree: node_id (root 0), parent_id, depth,
    feature name and threshold of the split (rows with feature <= threshold go
    left), Gini impurity and class counts of the training rows reaching the
    node, and is_leaf.  Read from the model's saved node data; depth comes
    from one parent join per tree level."""
    data = spark.read.parquet(f"{tree_path}/data")
    names = F.array(*[F.lit(n) for n in feature_names])
    counts = F.col("impurityStats")
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    gini = F.lit(1.0) - F.aggregate(counts, F.lit(0.0), lambda a, x: a + (x / total) * (x / total))
    is_leaf = F.col("leftChild") < 0
    nodes = data.select(
        F.col("id").alias("node_id"), is_leaf.alias("is_leaf"),
        F.when(~is_leaf, names[F.col("split.featureIndex")]).alias("feature"),
        F.when(~is_leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        gini.alias("impurity"),
        F.round(counts[0]).cast("bigint").alias("n_neg"),
        F.coalesce(F.round(F.get(counts, 1)).cast("bigint"), F.lit(0).cast("bigint")).alias("n_pos"),
        "leftChild", "rightChild")
    edges = nodes.where(~F.col("is_leaf")).select(
        F.col("node_id").alias("parent_id"), F.explode(F.array("leftChild", "rightChild")).alias("node_id"))
    with_parent = nodes.join(edges, "node_id", "left")
    level = with_parent.where(F.col("parent_id").isNull()).select("node_id", F.lit(0).alias("depth"))
    levels = [level]
    for d in range(1, max_depth + 1):
        level = edges.join(level.select(F.col("node_id").alias("parent_id")), "parent_id").select(
            "node_id", F.lit(d).alias("depth"))
        levels.append(level)
    depths = levels[0]
    for lv in levels[1:]:
        depths = depths.unionByName(lv)
    return with_parent.join(depths, "node_id").select(
        F.col("node_id").cast("int"), F.col("parent_id").cast("int"), F.col("depth").cast("int"), "feature",
        "threshold", "impurity", "n_neg", "n_pos", "is_leaf")


def poisson1_weight(u):
    """Poisson(1) draw from a uniform u in [0, 1) by inverting its CDF."""
    cdf, k, p = [], 0, math.exp(-1.0)
    total = 0.0
    while total < 1 - 1e-12 and k < 20:
        total += p
        cdf.append(total)
        k += 1
        p = p / k
    expr = F.lit(len(cdf))
    for i in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[i]), F.lit(i)).otherwise(expr)
    return expr


def forest_nodes(spark: SparkSession, forest: ForestModel, folder: str) -> ForestModel:
    """A fitted forest as saved in ``folder``, where tasks read its trees one at a time."""
    forest.write().overwrite().save(folder)
    return ForestModel.load(folder)


def cut_forest_probabilities(nodes: ForestModel, features: np.ndarray, depths: list[int], sizes: list[int]) -> np.ndarray:
    """Class-1 probabilities (row, depth, size) of the forests that result from cutting
    the trees at each depth and taking only the first trees."""
    return nodes.cut_probabilities(depths, sizes)(features)


def grid_search(train_with_folds: DataFrame, grid: list[dict], folder: str, folds: int = 5, seed: int = 42,
                parallelism: int = 4) -> list[tuple[int, int, int, int]]:
    """(setting, fold, n, correct) for every forest setting and fold.

    One forest per fold and feature count, grown with the most trees and without a depth
    limit, holds all smaller settings: a tree grown to depth 4 is the deep tree cut at
    depth 4, and any hundred of its trees are a forest of a hundred.  Preprocessing is
    refitted in each fold on its training part.  ``folder`` takes the fitted forests."""
    limit = lambda g: math.inf if g["max_depth"] is None else g["max_depth"]
    depths, sizes = sorted({limit(g) for g in grid}), sorted({g["n_trees"] for g in grid})

    def one(job):
        fold, width = job
        part = train_with_folds.where(F.col("fold") != fold)
        prep = preprocessor(array_col="features_array").fit(part)
        forest = random_forest(max(sizes), max(depths) if max(depths) < math.inf else None, width, seed).fit(prep.transform(part))
        nodes = forest_nodes(train_with_folds.sparkSession, forest, f"{folder}/forest-{fold}-{width}")
        probabilities = nodes.cut_probabilities(depths, sizes)

        def judge(batches):
            for batch in batches:
                if len(batch):
                    p = probabilities(np.stack(batch["features_array"]))
                    right = (p > 0.5) == (batch["label"].to_numpy() > 0.5)[:, None, None]
                    yield pd.DataFrame([{"n": len(batch), "correct": right.sum(axis=0).ravel()}])

        sums = prep.transform(train_with_folds.where(F.col("fold") == fold)).select("features_array", "label").mapInPandas(
            judge, "n long, correct array<long>").agg(F.sum("n"), *[F.sum(F.col("correct")[i]) for i in range(len(depths) * len(sizes))]).first()
        return job, sums[0] or 0, np.array([x or 0 for x in sums[1:]]).reshape(len(depths), len(sizes))

    widths = sorted({g["max_features_n"] for g in grid})
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = {job: (n, correct) for job, n, correct in pool.map(one, [(f, w) for f in range(folds) for w in widths])}
    out = []
    for i, g in enumerate(grid):
        for fold in range(folds):
            n, correct = found[fold, g["max_features_n"]]
            out.append((i, fold, int(n), int(correct[depths.index(limit(g)), sizes.index(g["n_trees"])])))
    return out


def linear_regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=False)

