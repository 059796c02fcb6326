"""Data-quality reports over the raw inputs: repeated listings, duplicated
help-centre texts and request redelivery per client session.

Each is a grouped aggregate with map-side partial aggregation, so a hot key
(one category, one text, one load-test session) is combined before the
shuffle and no group is collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import answering as ans
from quarry.operators.corpus import scan_corpus
from quarry.sources.tables import read_table

LISTING_CONTENT = ["title", "price", "star_rating", "availability", "category"]


def listing_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing contents (all five raw text fields, NULLs equal) seen more than
    once, with the number of copies and the first and last seq carrying it."""
    feed = read_table(spark, tables_dir, "listing_feed")
    return feed.groupBy(*LISTING_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    ).where(F.col("copies") > 1)


def kb_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned documents whose text is an exact copy of another document's:
    doc_id, the first doc_id with that text, and how many documents share it."""
    docs = scan_corpus(read_table(spark, tables_dir, "kb_files")).withColumn("_h", F.sha2("text", 256))
    groups = docs.groupBy("_h", "text").agg(F.min("doc_id").alias("first_doc_id"),
                                            F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return docs.join(groups, ["_h", "text"]).select("doc_id", "first_doc_id", F.col("copies").cast("bigint"))


def requests_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client session: rows delivered, distinct requests, redeliveries and
    invalid requests (a request counts once however often it arrived)."""
    raw = read_table(spark, tables_dir, "ask_requests")
    per_request = ans.validate_requests(
        raw.groupBy("session_id", "request_id").agg(
            F.count(F.lit(1)).alias("deliveries"), F.first("payload").alias("payload")))
    return per_request.groupBy("session_id").agg(
        F.sum("deliveries").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("redelivered"),
        F.count_if(~F.col("valid")).alias("invalid"))
