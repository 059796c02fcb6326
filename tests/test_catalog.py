import pandas as pd
from pyspark.sql import functions as F

from quarry.operators import catalog as cat
from quarry.operators.sequence import running_totals, with_consecutive_ids


def test_consecutive_ids_follow_order_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id")).repartition(13)
    out = with_consecutive_ids(df, [F.col("k"), F.col("id")], "rid", num_partitions=7).toPandas()
    out = out.sort_values("rid").reset_index(drop=True)
    assert out["rid"].tolist() == list(range(1, 5001))
    expect = out.sort_values(["k", "id"]).reset_index(drop=True)
    assert (out["id"] == expect["id"]).all()


def test_consecutive_ids_with_a_hot_leading_key(spark):
    # One key holds most rows: the composite range boundaries still split it.
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.lit("cold")).alias("g"), "id")
    out = with_consecutive_ids(df, [F.col("g"), F.col("id")], "rid", num_partitions=6).toPandas()
    ordered = out.sort_values(["g", "id"])["rid"].tolist()
    assert ordered == list(range(1, 3001))


def test_running_totals_match_cumsum(spark):
    pdf = pd.DataFrame({"s": [5, 1, 3, 3, 9, 2, 7], "v": [1, 2, 3, 4, 5, 6, 7]})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, [F.desc("s"), F.asc("v")], ["v"], num_partitions=3).toPandas().sort_values("_pos")
    want = pdf.sort_values(["s", "v"], ascending=[False, True])
    assert got["v"].tolist() == want["v"].tolist()
    assert got["v_cum"].tolist() == want["v"].cumsum().tolist()
    assert got["_pos"].tolist() == list(range(1, 8))


def _books(spark):
    rows = [(1, "a", 10.0, 1055.0, 5, True, 1), (2, "b", 11.0, 1160.5, 5, True, 1), (3, "c", 9.0, 949.5, 4, False, 1),
            (4, "d", 9.0, 949.5, 4, True, 1), (5, "e", 20.0, 2110.0, 1, True, 2), (6, "f", 1.0, 105.5, 3, False, 2)]
    books = spark.createDataFrame(rows, "book_id bigint, title string, price_gbp double, price_inr double, "
                                        "rating int, in_stock boolean, category_id bigint")
    cats = spark.createDataFrame([(1, "Alpha"), (2, "beta")], "category_id bigint, category_name string")
    return books, cats


def test_top_rated_per_category_breaks_ties_by_book_id(spark):
    books, cats = _books(spark)
    got = cat.top_rated_per_category(books, cats, 2).orderBy("category_name", "rank").collect()
    assert [(r.category_name, r.rank, r.book_id) for r in got] == [
        ("Alpha", 1, 2), ("Alpha", 2, 1), ("beta", 1, 6), ("beta", 2, 5)]
    sql = cat.top_rated_per_category_sql(books, cats, 2)
    assert cat.frames_equal(sql, cat.top_rated_per_category(books, cats, 2)).first().equal


def test_constraint_checks_count_each_violation(spark):
    books, cats = _books(spark)
    bad_books = books.unionByName(spark.createDataFrame(
        [(6, None, 1.0, 1.0, None, True, 9), (None, "z", 1.0, 1.0, 1, True, None)], books.schema))
    bad_cats = cats.unionByName(spark.createDataFrame([(2, "beta")], cats.schema))
    got = {(r.table_name, r.column_name, r.check_name): r.violations
           for r in cat.constraint_violations(bad_cats, bad_books).collect()}
    assert got[("categories", "category_id", "unique")] == 2
    assert got[("categories", "category_name", "unique")] == 2
    assert got[("books", "book_id", "unique")] == 2
    assert got[("books", "book_id", "not_null")] == 1
    assert got[("books", "title", "not_null")] == 1
    assert got[("books", "rating", "not_null")] == 1
    assert got[("books", "category_id", "foreign_key")] == 1
    assert len(got) == 13


def test_category_dimension_sorts_by_code_point(spark):
    df = spark.createDataFrame([("alpha",), ("Zeta",), ("Alpha",), ("alpha",)], "category string")
    got = [(r.category_id, r.category_name) for r in cat.category_dimension(df).orderBy("category_id").collect()]
    assert got == [(1, "Alpha"), (2, "Zeta"), (3, "alpha")]


def test_price_outliers_use_interpolated_quartiles(spark):
    books = spark.createDataFrame([(i, float(v), 1) for i, v in enumerate([1, 2, 3, 10])],
                                  "book_id bigint, price_inr double, category_id bigint")
    cats = spark.createDataFrame([(1, "c")], "category_id bigint, category_name string")
    r = cat.category_price_outliers(books, cats).first()
    assert (r.q1, r.q3) == (1.75, 4.75)
    assert r.outliers == 1


def test_frames_equal_counts_repeated_rows(spark):
    frame = lambda rows, columns="a long, b string": spark.createDataFrame(rows, columns)
    a = frame([(1, "x"), (1, "x"), (None, None)])
    cases = [(a.repartition(3), (3, 3, True)), (frame([(1, "x"), (None, None), (None, None)]), (3, 3, False)), (frame([]), (3, 0, False)),
             (frame([(1, "x")] * 3, "a long, c string"), (3, 3, False)), (frame([(1, "x")] * 2, "a int, b string"), (3, 2, False))]
    assert [tuple(cat.frames_equal(a, b).first()) for b, _ in cases] == [want for _, want in cases]
    assert tuple(cat.frames_equal(frame([]), frame([])).first()) == (0, 0, True)
