"""Output tables that survive later runs, exact snapshots and JSON, and the tuning search."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.functions.json_checks import parse_object
from quarry.operators import models as mdl
from quarry.plans import answering, catalog, modelling, profile
from quarry.sources.sinks import read_current, write_table


def test_a_later_run_leaves_earlier_results_whole(spark, out_dir, tables_dir):
    path = f"{out_dir}/numbers"
    assert read_current(spark, path) is None
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), read_current(spark, path).count()) == (3, 5, 5)
    with ThreadPoolExecutor(3) as pool:
        jobs = [catalog.books_fact_load, catalog.catalog_constraint_check, catalog.books_fact_load]
        books, _, again = pool.map(lambda job: job(spark, tables_dir, out_dir), jobs)
    assert books.exceptAll(again).isEmpty() and books.count() == catalog.listings(spark, tables_dir).count()


def test_only_one_json_object_counts(spark):
    good = ['{"query":"a"}', ' {"query":"}"}\n', '{"a":[{"b":1}]}', '{"query":"a","query":"b"}', "{}"]
    bad = ['{"query":"a"} {"x":1}', '{"query":"a"} see {b}', '{"query":"a"}}', '{"a":1}, {"b":2}', '{"a":1}] [{"b":2}', "[{}]", '{"a":1', "", None, '"{}"']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


def test_snapshots_of_two_folders(spark, data_root, out_dir):
    """A snapshot of other tables, written to the same place, leaves the first result whole."""
    first = profile.passenger_csv_snapshot(spark, f"{data_root}/sf0.001", out_dir)
    n = first.count()
    assert profile.passenger_csv_snapshot(spark, f"{data_root}/sf0.01", out_dir).count() > n == first.count()


def test_cut_forest_equals_the_forest(spark, tables_dir, out_dir):
    train, test = modelling.split_frames(spark, tables_dir)
    prep = mdl.preprocessor(array_col="f").fit(train)
    forest = mdl.random_forest(12, 6, 2).fit(prep.transform(train))
    nodes = mdl.forest_nodes(spark, forest, out_dir)
    rows = forest.transform(prep.transform(test)).select("f", vector_to_array("probability")[1].alias("p")).collect()
    found = mdl.cut_forest_probabilities(nodes, np.array([r.f for r in rows]), [0, 2, 30], [1, 12])
    assert np.allclose(found[:, 2, 1], [r.p for r in rows])
    assert np.ptp(found[:, 0], axis=0).max() == 0 and len(np.unique(found[:, 1, 0])) <= 4


def test_tuning_on_a_small_grid(spark, tables_dir, out_dir, monkeypatch):
    small = [g | {"n_trees": g["n_trees"] // 20} for g in modelling.GRID if g["max_depth"] != 8]
    monkeypatch.setattr(modelling, "GRID", small)
    means = modelling.grid_search_forest(spark, tables_dir, out_dir).collect()
    folds = modelling.grid_search_by_fold(spark, tables_dir, out_dir).collect()
    assert len(means) == len(small) and len(folds) == 5 * len(small) and sum(r.best for r in means) == 1
    train, _ = modelling.split_frames(spark, tables_dir)
    assert sum(r.n for r in folds) == len(small) * train.count()
    for m in means:
        own = [r.correct / r.n for r in folds if (r.n_trees, r.max_depth, r.max_features) == (m.n_trees, m.max_depth, m.max_features)]
        assert m.mean_cv_accuracy == pytest.approx(np.mean(own)) and m.mean_cv_accuracy <= max(x.mean_cv_accuracy for x in means if x.best)
    oob = modelling.oob_accuracy(spark, tables_dir, out_dir).first()
    assert all(0.5 < x <= 1 for x in oob)
    assert tuple(modelling.model_save_reload(spark, tables_dir, out_dir).first()) == (modelling.passengers(spark, tables_dir).count(), 0, True)
    scored = modelling.score_passengers(spark, tables_dir, out_dir)
    assert scored.where("prediction <> cast(probability > 0.5 as int)").isEmpty()


def test_fare_regression_is_least_squares(spark, tables_dir):
    raw = modelling.spl.split(modelling.passengers(spark, tables_dir), "passenger_id", None, 0.2, modelling.SEED)
    prep = mdl.preprocessor(mdl.REGRESSION_NUMERIC, array_col="f").fit(raw.where("split = 'train'"))
    rows = prep.transform(raw).select("passenger_id", "split", "fare", "f").toPandas()
    x, y, train = np.column_stack([np.ones(len(rows)), np.stack(rows["f"])]), rows["fare"].to_numpy(), (rows["split"] == "train").to_numpy()
    expected = dict(zip(rows["passenger_id"][~train], x[~train] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]))
    found = {r.passenger_id: r.predicted for r in modelling.fare_linear_regression(spark, tables_dir).collect()}
    assert found.keys() == expected.keys() and np.allclose([found[i] for i in expected], list(expected.values()), atol=1e-4)
    summary = modelling.residual_summary(spark, tables_dir).toPandas()
    assert summary["n"].sum() == len(found)


def test_class_balance_and_approximate_outliers(spark, tables_dir):
    shares = modelling.class_balance(spark, tables_dir).toPandas()
    assert np.allclose(shares.groupby("part")["share"].sum(), 1) and set(shares["part"]) == {"all", "train", "test"}
    assert np.ptp(shares[shares["survived"] == 1]["share"]) < 0.01
    columns = profile.iqr_outliers(spark, tables_dir).columns
    exact, near = (f(spark, tables_dir).orderBy(columns[0]).toPandas() for f in (profile.iqr_outliers, profile.approx_iqr_outliers))
    assert np.allclose(exact.select_dtypes("number"), near.select_dtypes("number"), rtol=0.1, atol=2)


def test_answer_reports(spark, tables_dir):
    valid = answering.valid_requests(spark, tables_dir).count()
    modes = answering.answer_mode_comparison(spark, tables_dir).collect()
    assert len(modes) == 4 and sum(r.requests for r in modes) == valid
    assert all(r.offline_refused == r.requests for r in modes if r.offline_intent == "general_question")
    audit = answering.answer_source_audit(spark, tables_dir).collect()
    assert all(len(r.ungrounded) == r.cited if r.template == "direct" else len(r.ungrounded) <= r.cited for r in audit)
    usage = answering.kb_document_usage(spark, tables_dir).collect()
    assert sum(r.top_hit for r in usage) == answering.extractive_answer(spark, tables_dir).count()
    assert all(r.top_hit <= r.retrieved and (r.indexed or not r.retrieved) for r in usage)
