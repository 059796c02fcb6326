"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (rather than trusting whatever a file says)
keeps every job's column types stable and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("star_rating", T.StringType()),
    T.StructField("availability", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

PASSENGERS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("who", T.StringType()),
    T.StructField("adult_male", T.BooleanType()),
    T.StructField("deck", T.StringType()),
    T.StructField("embark_town", T.StringType()),
    T.StructField("alive", T.StringType()),
    T.StructField("alone", T.BooleanType()),
])

KB_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

KB_VECTORS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

ASK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("query_embedding", T.ArrayType(T.FloatType())),
])

MODEL_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
])

SCHEMAS = {
    "listing_feed": LISTING_FEED,
    "shop_pages": SHOP_PAGES,
    "passengers": PASSENGERS,
    "kb_files": KB_FILES,
    "kb_vectors": KB_VECTORS,
    "ask_requests": ASK_REQUESTS,
    "model_replies": MODEL_REPLIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
