"""Long pagination walks, quantiles of hot groups, and charsets by the byte rule."""

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.pages import pagination_walk
from quarry.operators.profiling import exact_quantiles, medians_and_modes


def test_long_chains_and_cycles(spark):
    """A chain of 300 pages whose last links back to page 5, a second start inside it, and a chain that ends at a failed page."""
    edges = [(f"a{i}", f"a{i + 1}") for i in range(1, 300)] + [("a300", "a5"), ("b1", "b2"), ("b2", "b3"), ("b3", "gone")]
    status = [(u, u != "b3") for u, _ in edges]
    starts = [("i", 1, "A", "a1"), ("i", 2, "B", "a290"), ("i", 3, "C", "b1"), ("i", 4, "D", "nowhere"), ("i", 5, "E", "b3")]
    visited, stops = pagination_walk(
        spark.createDataFrame(starts, "index_url string, category_pos int, category_name string, url string"),
        spark.createDataFrame(edges, "url string, next_url string"), spark.createDataFrame(status, "url string, usable boolean"))
    follow, usable, expected = dict(edges), dict(status), set()
    for _, pos, _, url in starts:
        page, seen = 1, set()
        while usable.get(url) and url not in seen:
            seen.add(url)
            expected.add((pos, page, url))
            url, page = follow.get(url), page + 1
    assert {(r.category_pos, r.page_no, r.url) for r in visited.collect()} == expected and visited.count() == len(expected)
    assert sorted((r.category_pos, r.page_no, r.url, r.reason) for r in stops.collect()) == [
        (3, 3, "b3", "unusable"), (4, 1, "nowhere", "missing"), (5, 1, "b3", "unusable")]


def test_quantiles_equal_percentile(spark):
    rows = [("hot" if i % 3 else ("b", None)[i % 2], float(i * 7919 % 101) if i % 10 else None) for i in range(3000)] + [("one", 4.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {r.g: r._q for r in exact_quantiles(df, ["g"], probs).collect()}
    expected = df.where("value is not null").groupBy("g").agg(F.percentile("value", F.array(*map(F.lit, probs))).alias("q")).collect()
    assert found.keys() == {r.g for r in expected} and all(np.allclose(found[r.g], r.q) for r in expected)


def test_medians_and_modes(spark):
    nan = float("nan")
    rows = [(1.0, 3, "b", None), (nan, 1, "a", None), (2.0, None, "b", None), (None, 2, "a", None), (10.0, 2, None, None)]
    df = spark.createDataFrame(rows, "x double, n int, s string, none string")
    assert medians_and_modes(df, ["x", "n"], ["s", "none"]) == {"x": 2.0, "n": 2.0, "s": "a", "none": None}
    assert medians_and_modes(df.limit(0), ["x"], ["s"]) == {"x": None, "s": None}
