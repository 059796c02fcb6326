"""Daily listing count, stock and mean price per category, kept up to date as listings arrive.

Each batch adds its own totals per day and category; the table is their sum.  So no
state has to be kept, late listings count on their own day, and a batch replayed after
a failure supersedes its totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import contains_ci
from quarry.operators.listings import IN_STOCK_PHRASE, parsed_price
from quarry.sources.sinks import read_batches, write_batch
from quarry.sources.tables import LISTING_FEED
from quarry.streaming.files import file_stream, start

TOTALS = "day date, category string, listings long, in_stock long, priced long, price_sum double"


def day_totals(listings: DataFrame) -> DataFrame:
    """Totals per UTC day and category, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("cast(floor(unix_micros(scraped_at) / 86400000000) as int)"))
    price = parsed_price(F.col("price"))
    return listings.groupBy(day.alias("day"), "category").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(contains_ci(F.col("availability"), IN_STOCK_PHRASE)).alias("in_stock"),
        F.count(price).alias("priced"), F.sum(price).alias("price_sum"))


def start_daily_prices(spark: SparkSession, listings_path: str, out_dir: str, checkpoint_dir: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the listing files at ``listings_path``."""
    listings = file_stream(spark, listings_path, LISTING_FEED, max_files_per_trigger)
    writer = listings.writeStream.foreachBatch(lambda df, batch_id: write_batch(day_totals(df), f"{out_dir}/totals", batch_id))
    return start(writer, checkpoint_dir or f"{out_dir}/_checkpoint", available_now)


def read_daily_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as of the last finished batch."""
    sums = read_batches(spark, f"{out_dir}/totals", TOTALS).groupBy("day", "category").agg(
        *[F.sum(c).alias(c) for c in ("listings", "in_stock", "priced", "price_sum")])
    return sums.select("day", "category", "listings", "in_stock", "priced",
                       F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced")).alias("mean_price_gbp"))
