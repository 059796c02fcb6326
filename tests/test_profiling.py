import math

import numpy as np
import pandas as pd

from quarry.operators import profiling as prof


def _frame(spark):
    pdf = pd.DataFrame({
        "id": [1, 2, 3, 4, 5, 6],
        "x": [1.0, 2.0, float("nan"), 3.0, 10.0, None],
        "y": [2.0, 4.0, 6.0, 6.0, 20.0, 1.0],
        "k": [5, 5, 5, 5, 5, 5],
        "s": ["a", "b", None, "a", "b", "b"],
        "flag": [True, False, True, True, None, False],
    })
    schema = "id bigint, x double, y double, k int, s string, flag boolean"
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), schema)


def test_nan_counts_as_missing(spark):
    _, df = _frame(spark)
    got = {r.column_name: r.missing for r in prof.missing_counts(df).collect()}
    assert got["x"] == 2 and got["s"] == 1 and got["flag"] == 1 and got["*"] == 4


def test_describe_matches_pandas_for_numeric_columns(spark):
    pdf, df = _frame(spark)
    got = {r.column_name: r for r in prof.describe_summary(df).collect()}
    d = pdf["y"].describe()
    r = got["y"]
    for a, b in [(r["count"], d["count"]), (r["mean"], d["mean"]), (r["std"], d["std"]), (r["q25"], d["25%"]),
                 (r["q50"], d["50%"]), (r["q75"], d["75%"]), (r["min"], d["min"]), (r["max"], d["max"])]:
        assert math.isclose(a, b, rel_tol=1e-12)
    assert got["x"]["count"] == 4
    assert got["s"]["unique"] == 2 and got["s"]["top"] == "b" and got["s"]["freq"] == 3
    assert got["flag"]["top"] == "true" and got["flag"]["freq"] == 3


def test_correlation_of_constant_column_is_null_and_matrix_symmetric(spark):
    _, df = _frame(spark)
    m = {(r.col1, r.col2): r.r for r in prof.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert m[("k", "k")] is None and m[("x", "k")] is None
    assert m[("x", "x")] == 1.0
    assert m[("x", "y")] == m[("y", "x")]
    xs, ys = [1.0, 2.0, 3.0, 10.0], [2.0, 4.0, 6.0, 20.0]
    assert math.isclose(m[("x", "y")], float(np.corrcoef(xs, ys)[0, 1]), rel_tol=1e-12)


def test_histogram_puts_max_in_last_bin_and_keeps_empty_bins(spark):
    long = spark.createDataFrame([("v", float(x)) for x in [0, 1, 2, 3, 30]], "series string, value double")
    h = prof.histogram(long, bins=30).orderBy("bin").collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 5
    assert h[-1]["count"] == 1 and h[0]["count"] == 1 and h[1]["count"] == 1


def test_missing_policy_drops_imputes_and_removes(spark):
    rows = [(i, float(i) if i % 5 else None, "S" if i != 1 else None, "D" if i == 2 else None) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id bigint, age double, port string, deck string")
    out = prof.apply_missing_policy(df)
    assert out.columns == ["id", "age", "port"]
    pdf = out.toPandas()
    assert 1 not in pdf["id"].tolist() and len(pdf) == 39
    kept = [float(i) for i in range(2, 41) if i % 5]
    assert pdf.loc[pdf["id"] == 5, "age"].iloc[0] == float(np.median(kept))


def test_rate_by_two_keys_includes_empty_combinations(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 2, 0), ("f", 1, 1)], "sex string, pclass int, survived int")
    got = {(r.sex, r.pclass): (r.n, r.rate) for r in prof.rate_by_two_keys(df, "sex", "pclass", "survived").collect()}
    assert got == {("m", 1): (1, 1.0), ("m", 2): (1, 0.0), ("f", 1): (1, 1.0), ("f", 2): (0, None)}


def test_class_density_integrates_to_class_share(spark):
    rng = np.random.default_rng(1)
    rows = [(int(c), float(v)) for c, v in zip(rng.integers(0, 2, 400), rng.normal(30, 10, 400))]
    df = spark.createDataFrame(rows, "survived int, age double")
    d = prof.class_density(df, ["age"], "survived", points=200).toPandas()
    shares = pd.Series([c for c, _ in rows]).value_counts(normalize=True)
    for cls, g in d.groupby("survived"):
        g = g.sort_values("point")
        area = np.trapezoid(g["density"], g["x"])
        assert abs(area - shares[cls]) < 0.05
        # brute force at one grid point
        xs = np.array([v for c, v in rows if c == cls])
        h = xs.std(ddof=1) * len(xs) ** -0.2
        x0 = g["x"].iloc[100]
        want = len(xs) / len(rows) * np.exp(-0.5 * ((x0 - xs) / h) ** 2).sum() / (len(xs) * h * np.sqrt(2 * np.pi))
        assert math.isclose(g["density"].iloc[100], want, rel_tol=1e-9)


def test_box_stats_broadcast_the_quartiles_not_the_values(spark, tmp_path, capsys):
    spark.range(1000).selectExpr("id % 3 as g", "cast(id as double) as x").write.parquet(str(tmp_path / "rows"))
    prof.box_stats(spark.read.parquet(str(tmp_path / "rows")), ["x"], "g").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
