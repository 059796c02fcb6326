"""Modelling jobs over the passengers table: splits, folds, features,
classifiers and their comparison, rebalancing, tuning, fare regression,
and saving and reloading the tuned pipeline.

Modelling starts from the raw rows on purpose: every statistic used to
prepare features is fitted on training rows only, so nothing about the
test rows leaks into training.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import round_half_even
from quarry.operators import metrics as met
from quarry.operators import models as mdl
from quarry.operators import splits as spl
from quarry.operators.bagging import fit_bagged_forest, out_of_bag
from quarry.operators.forests import busy_tasks
from quarry.operators.imbalance import oversample_minority
from quarry.session import output_path
from quarry.sources.sinks import new_version, read_current, write_table
from quarry.sources.snapshot import read_csv_snapshot
from quarry.sources.tables import PASSENGERS, read_table

SEED = 42
MODEL_ORDER = ["logistic_regression", "decision_tree", "random_forest"]
# Forest settings searched: trees x depth (None = no limit) x features per
# split ('sqrt' and 'log2' of 8 features, rounded down).
GRID = [{"n_trees": t, "max_depth": d, "max_features": f, "max_features_n": n}
        for t in (100, 200, 300) for d in (4, 8, None) for f, n in (("sqrt", 2), ("log2", 3))]


def _out(spark: SparkSession, out_dir: str | None, name: str, tables_dir: str | None = None) -> str:
    """Output location; by default one folder per input table folder, so a
    saved pipeline is only ever reused for the data it was trained on."""
    if out_dir is None:
        key = hashlib.sha1((tables_dir or "").rstrip("/").encode()).hexdigest()[:12]
        out_dir = output_path(spark, "modelling", key)
    return f"{out_dir}/{name}"


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def with_split(raw: DataFrame) -> DataFrame:
    return spl.split(raw, "passenger_id", "survived", 0.2, SEED)


def split_frames(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None):
    """(train, test) of the stratified split, labelled, cached for reuse."""
    raw = raw if raw is not None else passengers(spark, tables_dir)
    labelled = mdl.with_label(with_split(raw)).cache()
    return labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")


def stratified_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = with_split(passengers(spark, tables_dir)).select("passenger_id", "survived", "split")
    return write_table(out, _out(spark, out_dir, "split", tables_dir))


def plain_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spl.split(passengers(spark, tables_dir), "passenger_id", None, 0.2, SEED).select("passenger_id", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    train, _ = split_frames(spark, tables_dir)
    return spl.stratified_folds(train, "passenger_id", "survived", k).select("passenger_id", "survived", "fold")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = with_split(passengers(spark, tables_dir))
    parts = split.select("survived", F.explode(F.array(F.lit("all"), F.col("split"))).alias("part"))
    counts = parts.groupBy("part", "survived").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("part").agg(F.sum("n").alias("_t"))
    return counts.join(totals, "part").select("part", "survived", "n", (F.col("n") / F.col("_t")).alias("share"))


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = with_split(passengers(spark, tables_dir))
    prep = mdl.preprocessor(array_col="features_array").fit(raw.where(F.col("split") == "train"))
    return prep.transform(raw).select("passenger_id", "split", F.col("features_array").alias("features"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = split_frames(spark, tables_dir)
    return _class_weights(train)


def _class_weights(train: DataFrame) -> DataFrame:
    counts = train.groupBy("survived").agg(F.count(F.lit(1)).alias("n"))
    n_train = counts.agg(F.sum("n")).scalar()
    return counts.select("survived", "n", (n_train / (2 * F.col("n"))).alias("weight"))


def minority_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = split_frames(spark, tables_dir)
    prep = mdl.preprocessor(array_col="features_array").fit(train)
    feats = prep.transform(train).select("passenger_id", "survived", F.col("features_array").alias("features"))
    return oversample_minority(feats, "passenger_id", "survived", "features", k=5, seed=SEED)


# -- stand-in scorers ---------------------------------------------------------

def _female_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = passengers(spark, tables_dir)
    return raw.select(F.col("survived").alias("label"),
                      (F.col("sex") == "female").cast("int").alias("prediction"))


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.confusion_matrix(_female_rule(spark, tables_dir))


def score_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.class1_metrics(_female_rule(spark, tables_dir))


def _fare_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = passengers(spark, tables_dir)
    return raw.select(F.col("survived").alias("label"),
                      F.when(~F.isnan("fare"), F.col("fare")).alias("score"))


def score_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.roc_curve(_fare_scores(spark, tables_dir))


def score_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.roc_auc(_fare_scores(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str, p: int = 7) -> DataFrame:
    """Stand-in fare predictor: mean training fare of the row's class."""
    raw = spl.split(passengers(spark, tables_dir), "passenger_id", None, 0.2, SEED)
    means = raw.where(F.col("split") == "train").groupBy("pclass").agg(F.avg("fare").alias("predicted"))
    test = raw.where(F.col("split") == "test").join(F.broadcast(means), "pclass", "left")
    return met.regression_metrics(test, "fare", "predicted", p)


# -- classifiers ---------------------------------------------------------------

def _fit_and_score(train: DataFrame, test: DataFrame, estimator) -> DataFrame:
    model = mdl.fit_pipeline(train, estimator)
    return mdl.score(model, test, ["passenger_id", "survived"])


def _estimator(name: str, n_train: int):
    if name == "logistic_regression":
        return mdl.logistic_regression(n_train)
    if name == "decision_tree":
        return mdl.decision_tree()
    return mdl.random_forest(200, None, 2, SEED)


def _train_and_score(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    train, test = split_frames(spark, tables_dir)
    return _fit_and_score(train, test, _estimator(name, train.count()))


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "logistic_regression")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "decision_tree")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train_and_score(spark, tables_dir, "random_forest")


def _metrics_row(scored: DataFrame, name_col: str, name: str, with_auc: bool = True) -> DataFrame:
    s = scored.select(F.col("survived").alias("label"), "prediction", F.col("probability").alias("score"))
    m = met.class1_metrics(s, places=4)
    if with_auc:
        auc = met.roc_auc(s).select(round_half_even(F.col("auc"), 4).alias("auc"))
        m = m.select("*", auc.scalar().alias("auc"))
    return m.select(F.lit(name).alias(name_col), *[c for c in m.columns])


def _scored_models(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """The test rows as scored by each classifier."""
    n_train = train.count()
    return {name: _fit_and_score(train, test, _estimator(name, n_train)).cache() for name in MODEL_ORDER}


def _comparison(scored: dict[str, DataFrame]) -> DataFrame:
    rows = [_metrics_row(df, "model", name) for name, df in scored.items()]
    return functools.reduce(DataFrame.unionByName, rows).select("model", "accuracy", "precision", "recall", "f1", "auc")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _comparison(_scored_models(*split_frames(spark, tables_dir)))


def _per_model(spark: SparkSession, tables_dir: str, measure) -> DataFrame:
    """``measure`` of each classifier's scored test rows (label, prediction, score), with the model's name."""
    rows = [measure(df.select(F.col("survived").alias("label"), "prediction", F.col("probability").alias("score")))
            .select(F.lit(name).alias("model"), "*") for name, df in _scored_models(*split_frames(spark, tables_dir)).items()]
    return functools.reduce(DataFrame.unionByName, rows)


def model_confusion_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of each classifier on the test rows."""
    return _per_model(spark, tables_dir, met.confusion_matrix)


def model_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of each classifier on the test rows."""
    return _per_model(spark, tables_dir, met.roc_curve)


def permutation_importance(spark: SparkSession, tables_dir: str, shuffles: int = 5) -> DataFrame:
    """How much test accuracy each classifier loses when one raw column's values are
    shuffled among the test rows; mean of ``shuffles`` seeded shuffles."""
    train, test = split_frames(spark, tables_dir)
    n_train, columns = train.count(), mdl.NUMERIC + mdl.CATEGORICAL
    shuffled = spl.shuffled_columns(test, "passenger_id", columns, shuffles, SEED).cache()
    accuracy = F.avg((F.col("prediction") == F.col("survived")).cast("double"))

    def losses(name: str) -> DataFrame:
        model = mdl.fit_pipeline(train, _estimator(name, n_train))
        whole = mdl.score(model, test, ["survived"]).agg(accuracy.alias("accuracy"))
        return mdl.score(model, shuffled, ["feature", "survived"]).groupBy("feature").agg(accuracy.alias("shuffled_accuracy")).select(
            F.lit(name).alias("model"), "feature", whole.scalar().alias("accuracy"), "shuffled_accuracy")

    rows = functools.reduce(DataFrame.unionByName, map(losses, MODEL_ORDER))
    return rows.withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy"))


def best_model_by_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = model_comparison(spark, tables_dir)
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return table.orderBy(F.desc(round_half_even(F.col("f1"), 4)), order[F.col("model")]).limit(1).select(
        "model", "f1")


def imbalance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split_frames(spark, tables_dir)
    return _imbalance(train, test)


def _imbalance(train: DataFrame, test: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """``baseline``: the test rows as scored by the plain forest, if already at hand."""
    baseline = baseline if baseline is not None else _fit_and_score(train, test, mdl.random_forest(200, None, 2, SEED))
    weights = _class_weights(train).select("survived", F.col("weight").alias("w"))
    weighted_train = train.join(F.broadcast(weights), "survived")
    balanced = _fit_and_score(weighted_train, test, mdl.random_forest(200, None, 2, SEED, weight_col="w"))
    prep = mdl.preprocessor(array_col="features_array").fit(train)
    feats = prep.transform(train).select("passenger_id", "survived", F.col("features_array").alias("features"))
    over = oversample_minority(feats, "passenger_id", "survived", "features", k=5, seed=SEED)
    from pyspark.ml.functions import array_to_vector
    over_train = over.select(array_to_vector("features").alias("features"),
                             F.col("survived").cast("double").alias("label"))
    forest = mdl.random_forest(200, None, 2, SEED).fit(over_train)
    smote = mdl.score(_chain(prep, forest), test, ["passenger_id", "survived"])
    rows = None
    for name, scored in (("baseline", baseline), ("balanced_weights", balanced), ("smote", smote)):
        row = _metrics_row(scored, "strategy", name, with_auc=False)
        rows = row if rows is None else rows.unionByName(row)
    return rows.select("strategy", "precision", "recall", "f1")


def _chain(prep, model) -> PipelineModel:
    return PipelineModel(stages=[prep, model])


# -- tuning ----------------------------------------------------------------------

def _tune(spark: SparkSession, raw: DataFrame, train: DataFrame, path: str) -> DataFrame:
    """Search the grid, refit the best setting on all training rows, save that pipeline
    and write one row per setting and fold, with the pipeline's address."""
    folds = spl.stratified_folds(train, "passenger_id", "survived", 5)
    folds = folds.repartition(busy_tasks(folds)).cache()
    version = new_version(path)
    found = mdl.grid_search(folds, GRID, f"{version}-forests", 5, SEED)
    mean = [sum(c / n for i, _, n, c in found if i == k and n) / 5 for k in range(len(GRID))]
    best = max(range(len(GRID)), key=lambda k: (mean[k], -k))
    fit_bagged_forest(folds, "passenger_id", GRID[best]["n_trees"], GRID[best]["max_depth"], GRID[best]["max_features_n"], SEED).save(f"{version}-pipeline")
    folds.unpersist()
    rows = [(i, GRID[i]["n_trees"], GRID[i]["max_depth"], GRID[i]["max_features"], fold, n, c, c / n if n else None, i == best, f"{version}-pipeline")
            for i, fold, n, c in found]
    return write_table(spark.createDataFrame(rows, "setting int, n_trees int, max_depth int, max_features string, fold int, n bigint, "
                                                   "correct bigint, accuracy double, best boolean, pipeline string"), path)


def _tuning_result(spark: SparkSession, tables_dir: str, out_dir: str | None, raw: DataFrame | None = None,
                   train: DataFrame | None = None, again: bool = False) -> DataFrame:
    """The tuning rows for these passengers: those written earlier for equal rows,
    else, or if ``again``, those of a new search."""
    raw = raw if raw is not None else passengers(spark, tables_dir)
    n, total = raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    path = _out(spark, out_dir, f"tuned-forest-{n}-{total}", tables_dir)
    found = None if again else read_current(spark, path)
    if found is None:
        found = _tune(spark, raw, train if train is not None else split_frames(spark, tables_dir, raw)[0], path)
    return found


def _tuned_pipeline(tuning: DataFrame) -> PipelineModel:
    return PipelineModel.load(tuning.select("pipeline").first()[0])


def grid_search_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated grid search; the best setting refitted on all training
    rows is saved with its preprocessing."""
    return _grid_means(_tuning_result(spark, tables_dir, out_dir, again=True))


def _grid_means(tuning: DataFrame) -> DataFrame:
    return tuning.groupBy("setting", "n_trees", "max_depth", "max_features", "best").agg(
        F.avg("accuracy").alias("mean_cv_accuracy")).select("n_trees", "max_depth", "max_features", "mean_cv_accuracy", "best")


def grid_search_by_fold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tuning search fold by fold: rows, correct predictions and accuracy per setting."""
    return _tuning_result(spark, tables_dir, out_dir).drop("setting", "pipeline")


def oob_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    train, test = split_frames(spark, tables_dir)
    return _oob_accuracy(train, test, _tuning_result(spark, tables_dir, out_dir))


def _oob_accuracy(train: DataFrame, test: DataFrame, tuning: DataFrame) -> DataFrame:
    """Accuracy of the saved forest on training rows that its trees left out, in
    cross-validation, and on the test rows."""
    model = _tuned_pipeline(tuning)
    oob = out_of_bag(model, train)
    oob_acc = oob.agg(F.avg(((F.col("probability") > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    cv_acc = tuning.where("best").agg(F.avg("accuracy")).first()[0]
    scored = mdl.score(model, test, ["survived"])
    return scored.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double")).alias("test_accuracy")).select(
        F.lit(oob_acc).cast("double").alias("oob_accuracy"), F.lit(cv_acc).cast("double").alias("cv_accuracy"), "test_accuracy")


def tree_description(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_depth: int = 4) -> DataFrame:
    """Node-by-node description of the fitted decision tree, read back from the
    saved model."""
    train, _ = split_frames(spark, tables_dir)
    model = mdl.fit_pipeline(train, mdl.decision_tree(max_depth=max_depth))
    prep, tree = model.stages[0], model.stages[-1]
    path = new_version(_out(spark, out_dir, "decision_tree", tables_dir))
    tree.save(path)
    return mdl.tree_node_table(spark, path, prep.feature_names(), max_depth)


def score_passengers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    model = _tuned_pipeline(_tuning_result(spark, tables_dir, out_dir))
    return mdl.score(model, passengers(spark, tables_dir), ["passenger_id"])


def model_save_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    model = _tuned_pipeline(_tuning_result(spark, tables_dir, out_dir))
    path = new_version(_out(spark, out_dir, "tuned_pipeline_copy", tables_dir))
    model.save(path)
    again = PipelineModel.load(path)
    raw = passengers(spark, tables_dir)
    a = mdl.score(model, raw, ["passenger_id"])
    b = mdl.score(again, raw, ["passenger_id"]).select(
        "passenger_id", F.col("probability").alias("p2"), F.col("prediction").alias("y2"))
    joined = a.join(b, "passenger_id", "full")
    diff = ~(F.col("probability").eqNullSafe(F.col("p2")) & F.col("prediction").eqNullSafe(F.col("y2")))
    return joined.agg(F.count(F.lit(1)).alias("rows_compared"), F.count_if(diff).alias("mismatches")).select(
        "rows_compared", "mismatches", (F.col("mismatches") == 0).alias("equal"))


# -- regression --------------------------------------------------------------------

def _fare_regression(raw: DataFrame) -> DataFrame:
    split = spl.split(raw, "passenger_id", None, 0.2, SEED).withColumn("label", F.col("fare"))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = mdl.fit_pipeline(train, mdl.linear_regression(), numeric=mdl.REGRESSION_NUMERIC)
    return model.transform(test).select("passenger_id", "fare", F.col("prediction").alias("predicted"))


def fare_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fare_regression(passengers(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    from quarry.operators.profiling import equal_width_bin
    pred = _fare_regression(passengers(spark, tables_dir)).cache()
    lo = pred.agg(F.min("predicted")).scalar()
    hi = pred.agg(F.max("predicted")).scalar()
    binned = pred.select("predicted", (F.col("fare") - F.col("predicted")).alias("residual"),
                         equal_width_bin(F.col("predicted"), lo, hi, buckets).alias("bucket"))
    return binned.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg("predicted").alias("mean_predicted"),
        F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("std_residual"))


# -- whole job ----------------------------------------------------------------------

def passenger_modelling_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            snapshot_path: str | None = None) -> DataFrame:
    """Whole modelling job from the raw CSV snapshot: split, compare, rebalance,
    tune, regress, save and check the tuned pipeline.  Returns the comparison
    table with a row for the tuned forest."""
    from quarry.plans.profile import passenger_csv_snapshot
    if snapshot_path is None:
        raw = passenger_csv_snapshot(spark, tables_dir, out_dir)
    else:
        raw = read_csv_snapshot(spark, snapshot_path, PASSENGERS)
    split = write_table(with_split(raw).select("passenger_id", "survived", "split"), _out(spark, out_dir, "split", tables_dir))
    labelled = mdl.with_label(raw.join(split.select("passenger_id", "split"), "passenger_id")).cache()
    train, test = labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")
    scored = _scored_models(train, test)
    comparison = write_table(_comparison(scored), _out(spark, out_dir, "model_comparison", tables_dir))
    write_table(_imbalance(train, test, scored["random_forest"]), _out(spark, out_dir, "imbalance_comparison", tables_dir))
    tuning = _tuning_result(spark, tables_dir, out_dir, raw, train)
    write_table(_oob_accuracy(train, test, tuning), _out(spark, out_dir, "oob_accuracy", tables_dir))
    reloaded = _tuned_pipeline(tuning)
    path = new_version(_out(spark, out_dir, "tuned_pipeline_copy", tables_dir))
    reloaded.save(path)
    a = mdl.score(reloaded, labelled, ["passenger_id"])
    b = mdl.score(PipelineModel.load(path), labelled, ["passenger_id"]).select("passenger_id", F.col("probability").alias("p2"))
    mismatches = a.join(b, "passenger_id").where(~F.col("probability").eqNullSafe(F.col("p2"))).count()
    if mismatches:
        raise RuntimeError(f"reloaded pipeline disagrees on {mismatches} rows")
    write_table(_fare_regression(raw), _out(spark, out_dir, "fare_predictions", tables_dir))
    tuned = _metrics_row(mdl.score(reloaded, test, ["passenger_id", "survived"]), "model", "tuned_forest")
    return comparison.unionByName(tuned.select(*comparison.columns))
