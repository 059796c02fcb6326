"""Catalog jobs over the raw listing feed: clean, build the categories
dimension and the books fact table, check constraints, and report.

Each job takes the session and the folder holding the raw tables and returns
one DataFrame.  Jobs that load tables write them under ``out_dir`` (default:
the session's output location, see :mod:`quarry.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import catalog as cat
from quarry.operators.listings import clean_listings, null_counts_long
from quarry.session import output_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or output_path(spark, "catalog")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_feed")


def cleaned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_listings: typed price, rupee price, rating and stock flag per raw row."""
    return clean_listings(listings(spark, tables_dir))


def listing_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per column of the raw feed and of the cleaned listings."""
    raw = listings(spark, tables_dir)
    return null_counts_long(raw, "raw").unionByName(
        null_counts_long(clean_listings(raw), "clean")).select(
        "stage", "column_name", F.col("n").cast("bigint").alias("null_count"))


def listings_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings(spark, tables_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"))


def build_catalog(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(categories, books) computed from the raw feed, ids in seq order."""
    raw = listings(spark, tables_dir)
    categories = cat.category_dimension(raw)
    books = cat.books_fact(clean_listings(raw), categories, [F.col("seq")])
    return categories, books


def load_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the categories and books tables (replacing them) and return them as read back."""
    out = _out(spark, out_dir)
    raw = listings(spark, tables_dir)
    categories = write_table(cat.category_dimension(raw), f"{out}/categories")
    books = write_table(cat.books_fact(clean_listings(raw), categories, [F.col("seq")]), f"{out}/books")
    return categories, books


def category_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = listings(spark, tables_dir)
    return write_table(cat.category_dimension(raw), f"{_out(spark, out_dir)}/categories")


def books_fact_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_catalog(spark, tables_dir, out_dir)[1]


def catalog_constraint_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    categories, books = load_catalog(spark, tables_dir, out_dir)
    return cat.constraint_violations(categories, books)


def category_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories, books = build_catalog(spark, tables_dir)
    return cat.category_price_profile(books, categories)


def category_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories, books = build_catalog(spark, tables_dir)
    return cat.category_price_outliers(books, categories)


def instock_over_300_inr(spark: SparkSession, tables_dir: str, threshold: float = 300.0) -> DataFrame:
    _, books = build_catalog(spark, tables_dir)
    return books.where(F.col("in_stock") & (F.col("price_inr") > threshold)).select(
        "book_id", "title", "price_inr")


def top10_price_inr(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most expensive books; a global top-k (TakeOrderedAndProject keeps
    n rows per task, so only n x tasks rows reach the final merge)."""
    _, books = build_catalog(spark, tables_dir)
    top = books.select("book_id", "title", "price_inr").orderBy(
        F.desc("price_inr"), F.asc("book_id")).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "book_id", "title", "price_inr")


def _rank_window():
    from pyspark.sql import Window
    # Over at most n rows (the limit above), never over the data.
    return Window.orderBy(F.desc("price_inr"), F.asc("book_id"))


def distinct_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories, _ = build_catalog(spark, tables_dir)
    return categories.select("category_name").orderBy("category_name")


def rated_4_5_price_band(spark: SparkSession, tables_dir: str, low: float = 500.0, high: float = 2000.0) -> DataFrame:
    _, books = build_catalog(spark, tables_dir)
    return books.where(F.col("rating").isin(4, 5) & F.col("price_inr").between(low, high)).select(
        "book_id", "title", "rating", "price_inr")


def top10_rated_per_category(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    categories, books = build_catalog(spark, tables_dir)
    return cat.top_rated_per_category(books, categories, n)


def top10_per_category_crosscheck(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The per-category top list by SQL and by the DataFrame API, compared."""
    categories, books = build_catalog(spark, tables_dir)
    by_sql = cat.top_rated_per_category_sql(books, categories, n)
    by_frame = cat.top_rated_per_category(books, categories, n)
    return cat.frames_equal(by_sql, by_frame)
