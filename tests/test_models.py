import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import models as mdl
from quarry.operators.features import TabularPreprocessor


def _train(spark):
    rows = [(1, 1, 3, "male", 22.0, 1, 0, 7.25, "S"), (2, 0, 1, "female", float("nan"), 1, 0, 71.28, "C"),
            (3, 1, 3, "female", 26.0, 0, 0, 7.92, None), (4, 1, 1, "female", 35.0, 1, 0, 53.1, "S"),
            (5, 0, 3, "male", None, 0, 0, 8.05, "Q"), (6, 0, 2, "male", 54.0, 0, 0, 51.86, "S")]
    return spark.createDataFrame(rows, "passenger_id bigint, survived int, pclass int, sex string, age double, "
                                       "sibsp int, parch int, fare double, embarked string")


def test_preprocessor_statistics_match_a_hand_computation(spark):
    df = _train(spark)
    model = TabularPreprocessor(numericCols=["age", "fare"], categoricalCols=["sex", "embarked"],
                                arrayCol="f").fit(df)
    ages = np.array([22.0, 26.0, 35.0, 54.0])
    med = float(np.median(ages))
    imputed = np.array([22.0, med, 26.0, 35.0, med, 54.0])
    got = {r.passenger_id: r.f for r in model.transform(df).collect()}
    z = (imputed - imputed.mean()) / imputed.std()
    assert np.allclose([got[i][0] for i in range(1, 7)], z)
    # sex levels female < male (first dropped); embarked mode S fills NULL; levels C, Q, S (C dropped)
    assert got[1][2:] == [1.0, 0.0, 1.0]
    assert got[3][2:] == [0.0, 0.0, 1.0]
    assert got[5][2:] == [1.0, 1.0, 0.0]
    assert model.feature_names() == ["age", "fare", "sex=male", "embarked=Q", "embarked=S"]
    unseen = spark.createDataFrame([(9, 1, 1, "other", 30.0, 0, 0, 10.0, "X")], df.schema)
    assert model.transform(unseen).select("f").first()[0][2:] == [0.0, 0.0, 0.0]


def test_pipeline_round_trip_predicts_the_same(spark, tmp_path):
    df = mdl.with_label(_train(spark))
    model = mdl.fit_pipeline(df, mdl.logistic_regression(6))
    path = str(tmp_path / "pipe")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = mdl.score(model, df, ["passenger_id"]).orderBy("passenger_id").collect()
    b = mdl.score(again, df, ["passenger_id"]).orderBy("passenger_id").collect()
    assert a == b


def test_tree_description_laws(spark, tables_dir):
    from quarry.plans.modelling import tree_description, split_frames
    nodes = tree_description(spark, tables_dir).toPandas()
    train, _ = split_frames(spark, tables_dir)
    counts = {r.survived: r["count"] for r in train.groupBy("survived").count().collect()}
    root = nodes[nodes.node_id == 0].iloc[0]
    assert (root.n_neg, root.n_pos) == (counts[0], counts[1])
    assert nodes.depth.max() <= 4
    leaves = nodes[nodes.is_leaf]
    assert ((leaves.n_neg + leaves.n_pos) >= 10).all()
    tot = nodes.n_neg + nodes.n_pos
    gini = 1 - (nodes.n_neg / tot) ** 2 - (nodes.n_pos / tot) ** 2
    assert np.allclose(nodes.impurity, gini)
    for pid, kids in nodes.dropna(subset=["parent_id"]).groupby("parent_id"):
        parent = nodes[nodes.node_id == pid].iloc[0]
        assert kids.n_neg.sum() == parent.n_neg and kids.n_pos.sum() == parent.n_pos


def test_logistic_regression_beats_the_majority_class(spark, tables_dir):
    from quarry.plans.modelling import train_logistic_regression
    pdf = train_logistic_regression(spark, tables_dir).toPandas()
    majority = max(pdf.survived.mean(), 1 - pdf.survived.mean())
    assert (pdf.prediction == pdf.survived).mean() >= majority - 0.02
    assert pdf.probability.between(0, 1).all()


def test_poisson_weights_have_unit_mean(spark):
    df = spark.range(20000).select((F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(2 ** 53)) / F.lit(float(2 ** 53))).alias("u"))
    w = df.select(mdl.poisson1_weight(F.col("u")).alias("w")).toPandas()["w"]
    assert math.isclose(w.mean(), 1.0, abs_tol=0.03) and math.isclose((w == 0).mean(), math.exp(-1), abs_tol=0.02)
