"""Catalog star schema: the categories dimension, the books fact table, their
constraint checks and the reports run over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.profiling import exact_quantiles
from quarry.operators.sequence import with_consecutive_ids

BOOK_COLUMNS = ["book_id", "title", "price_gbp", "price_inr", "rating", "in_stock", "category_id"]


def category_dimension(listings: DataFrame, category_col: str = "category") -> DataFrame:
    """Distinct category names in code-point order, numbered from 1."""
    names = listings.select(F.col(category_col).alias("category_name")).where(
        F.col("category_name").isNotNull()).distinct()
    dim = with_consecutive_ids(names, [F.col("category_name")], "category_id")
    return dim.select(F.col("category_id").cast("bigint"), "category_name")


def books_fact(clean: DataFrame, categories: DataFrame, order: list, category_col: str = "category") -> DataFrame:
    """Cleaned listings with consecutive ``book_id`` in ``order`` and the
    category key looked up in the dimension.

    The dimension join is a plain equi-join: adaptive execution broadcasts the
    dimension when its measured size is small, and otherwise splits the hot
    category with its skew-join handling.
    """
    with_ids = with_consecutive_ids(clean, order, "book_id")
    joined = with_ids.join(categories, with_ids[category_col] == categories["category_name"], "left")
    return joined.select(*[F.col(c) for c in BOOK_COLUMNS])


def constraint_violations(categories: DataFrame, books: DataFrame) -> DataFrame:
    """Key, uniqueness, not-null and foreign-key checks as one table of counts.

    All not-null counts of a table come from one aggregate pass.  Uniqueness
    counts rows whose value occurs more than once (grouped count, then a sum
    over the duplicated groups).  The foreign key check is a left anti join,
    so only orphans travel.
    """
    def not_null(df, table, columns):
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit("not_null").alias("check_name"), F.col(f"n{i}").alias("violations"))
                for i, c in enumerate(columns)]
        return wide.select(F.inline(F.array(*rows)))

    def unique(df, table, column):
        dup = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1))
        return dup.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.lit("unique").alias("check_name"),
                          F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))

    orphans = books.where(F.col("category_id").isNotNull()).join(
        categories.select("category_id"), "category_id", "left_anti")
    fk = orphans.select(F.lit("books").alias("table_name"), F.lit("category_id").alias("column_name"),
                        F.lit("foreign_key").alias("check_name"),
                        F.count(F.lit(1)).alias("violations"))
    parts = [
        not_null(categories, "categories", ["category_id", "category_name"]),
        unique(categories, "categories", "category_id"),
        unique(categories, "categories", "category_name"),
        not_null(books, "books", BOOK_COLUMNS),
        unique(books, "books", "book_id"),
        fk,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check_name", F.col("violations").cast("bigint"))


def category_price_profile(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Per-category count, stock, mean and exact median rupee price, mean rating."""
    per = books.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if("in_stock").alias("in_stock_books"),
        F.avg("price_inr").alias("avg_price_inr"),
        F.avg("rating").alias("avg_rating"),
    )
    medians = exact_quantiles(books, ["category_id"], [0.5], "price_inr").select("category_id", F.col("_q")[0].alias("median_price_inr"))
    return per.join(medians, "category_id", "left").join(categories, "category_id").select(
        "category_name", "books", "in_stock_books", "avg_price_inr", "median_price_inr", "avg_rating")


def category_price_outliers(books: DataFrame, categories: DataFrame, k: float = 1.5) -> DataFrame:
    """Per-category quartiles of price_inr, 1.5 x IQR fences and the count of
    books strictly outside them.  No task holds a whole category; the
    one-row-per-category fence table is joined back to count outliers."""
    q = exact_quantiles(books, ["category_id"], [0.25, 0.75], "price_inr")
    fences = q.select(
        "category_id",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
    ).withColumn("lower_fence", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
     .withColumn("upper_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    counted = books.select("category_id", "price_inr").join(fences, "category_id").groupBy(
        "category_id", "q1", "q3", "lower_fence", "upper_fence").agg(
        F.count_if((F.col("price_inr") < F.col("lower_fence")) |
                   (F.col("price_inr") > F.col("upper_fence"))).alias("outliers"))
    return counted.join(categories, "category_id").select(
        "category_name", "q1", "q3", "lower_fence", "upper_fence", "outliers")


def top_n_per_group(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group.  Spark plans the rank filter as a
    WindowGroupLimit, so each task keeps only its n best rows per group before
    the shuffle and a hot group never ships all its rows."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_rated_per_category(books: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(
        books.select("book_id", "title", "rating", "price_inr", "category_id"),
        "category_id", [F.desc("rating"), F.desc("price_inr"), F.asc("book_id")], n)
    return ranked.join(categories, "category_id").select(
        "category_name", F.col("rank").cast("int"), "book_id", "title", "rating", "price_inr")


TOP_RATED_PER_CATEGORY_SQL = """
SELECT category_name, CAST(rank AS INT) AS rank, book_id, title, rating, price_inr
FROM (
  SELECT c.category_name, b.book_id, b.title, b.rating, b.price_inr,
         ROW_NUMBER() OVER (PARTITION BY b.category_id
                            ORDER BY b.rating DESC, b.price_inr DESC, b.book_id ASC) AS rank
  FROM {books} b JOIN {categories} c ON b.category_id = c.category_id
) ranked
WHERE rank <= {n}
"""


def top_rated_per_category_sql(books: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """The same report written in Spark SQL over temporary views."""
    from quarry.session import unique_name
    spark = books.sparkSession
    bv, cv = unique_name("books"), unique_name("categories")
    books.createOrReplaceTempView(bv)
    categories.createOrReplaceTempView(cv)
    return spark.sql(TOP_RATED_PER_CATEGORY_SQL.format(books=bv, categories=cv, n=int(n)))


def frames_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the row counts of ``a`` and ``b`` and whether both have the same
    columns, types and rows (as multisets; rank columns make order part of the
    rows).  Each side is computed once: every distinct row is counted on both."""
    same_schema = [(f.name, f.dataType) for f in a.schema.fields] == \
                  [(f.name, f.dataType) for f in b.schema.fields]
    sides = [df.select(*(df.columns if same_schema else ()), F.lit(in_a).alias("_a"), F.lit(1 - in_a).alias("_b")) for df, in_a in ((a, 1), (b, 0))]
    counts = sides[0].unionAll(sides[1]).groupBy(*(a.columns if same_schema else ())).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return counts.agg(F.coalesce(F.sum("_a"), F.lit(0)).alias("rows_sql"), F.coalesce(F.sum("_b"), F.lit(0)).alias("rows_frame"),
                      (F.coalesce(F.every(F.col("_a") == F.col("_b")), F.lit(True)) & F.lit(same_schema)).alias("equal"))
