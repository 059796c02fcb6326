"""Stored web pages: current fetch per URL, charset decoding, one parse per
page, and the pagination walk over the next-link edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.html import parse_catalog_page
from quarry.session import ensure_checkpoint_dir

INDEX_URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/index\.html$"

LINK_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("href", T.StringType())]))
CARD_TYPE = T.ArrayType(T.StructType([
    T.StructField("card_pos", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()), T.StructField("star_rating", T.StringType()),
    T.StructField("availability", T.StringType()), T.StructField("complete", T.BooleanType())]))
PARSED_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("is_index", T.BooleanType()),
    T.StructField("links", LINK_TYPE), T.StructField("cards", CARD_TYPE),
    T.StructField("next_url", T.StringType())])


def fetch_status(pages: DataFrame) -> DataFrame:
    """Current fetch of every URL (latest fetched_at, then larger page_id),
    the number of fetches and whether the current status is 200.

    An aggregate rather than a window: a URL fetched very often is combined
    map-side, and bodies do not travel."""
    per_url = pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "http_status"), F.struct("fetched_at", "page_id")).alias("cur"),
        F.count(F.lit(1)).alias("fetches"))
    return per_url.select("url", "cur.page_id", "cur.fetched_at", "cur.http_status",
                          F.col("fetches").cast("bigint"), (F.col("cur.http_status") == 200).alias("usable"))


def decode_body(body) -> tuple:
    """(charset, text): UTF-8 when the bytes are valid UTF-8, else ISO-8859-1."""
    as_utf8 = body.cast("string")
    valid = F.is_valid_utf8(as_utf8)
    charset = F.when(valid, F.lit("utf-8")).otherwise(F.lit("iso-8859-1"))
    text = F.when(valid, as_utf8).otherwise(F.decode(body, "ISO-8859-1"))
    return charset, text


#: The byte sequences of well-formed UTF-8, each byte written as the character of its value.
UTF8_SEQUENCES = (r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
                  r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def decode_by_rule(body) -> tuple:
    """As :func:`decode_body`, but by the rule itself: a body is UTF-8 if nothing is
    left of it without its well-formed sequences."""
    as_latin = F.decode(body, "ISO-8859-1")
    valid = F.regexp_replace(as_latin, UTF8_SEQUENCES, "") == ""
    return F.when(valid, "utf-8").otherwise("iso-8859-1"), F.when(valid, body.cast("string")).otherwise(as_latin)


def usable_pages(pages: DataFrame, status: DataFrame | None = None, decode=decode_body) -> DataFrame:
    """(url, charset, html) of every URL whose current fetch has status 200."""
    status = status if status is not None else fetch_status(pages)
    current = status.where("usable").select("page_id")
    # Failed fetches leave at the scan; the join then keeps only current ones.
    bodies = pages.where("http_status = 200").select("page_id", "url", "body").join(current, "page_id")
    charset, text = decode(F.col("body"))
    return bodies.select("url", charset.alias("charset"), text.alias("html"))


#: Pages whose parsed contents are held at once.
PAGES_AT_ONCE = 100


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, whole = pa.string(), pa.int32()
    links = pa.list_(pa.struct([("pos", whole), ("name", text), ("href", text)]))
    cards = pa.list_(pa.struct([("card_pos", whole), ("title", text), ("price", text), ("star_rating", text), ("availability", text), ("complete", pa.bool_())]))
    schema = pa.schema([("url", text), ("is_index", pa.bool_()), ("links", links), ("cards", cards), ("next_url", text)])
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            rows = []
            for page in batch.slice(at, PAGES_AT_ONCE).to_pylist():
                parsed, is_index = parse_catalog_page(page["url"], page["html"]), bool(page["is_index"])
                rows.append({"url": page["url"], "is_index": is_index,
                             "links": parsed["links"] if is_index else [],
                             "cards": [] if is_index else parsed["cards"],
                             "next_url": None if is_index else parsed["next_url"]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def parse_pages(decoded: DataFrame) -> DataFrame:
    """One parse per usable page (Arrow batches through a Python worker, which holds a
    few parsed pages at a time): sidebar links of index pages, cards and next link of
    listing pages."""
    prepared = decoded.select("url", "html", F.col("url").rlike(INDEX_URL_PATTERN).alias("is_index"))
    return prepared.mapInArrow(_parse_batches, PARSED_SCHEMA)


def category_links(parsed: DataFrame) -> DataFrame:
    links = parsed.where("is_index").select("url", F.posexplode("links").alias("_i", "l"))
    return links.select(
        F.col("url").alias("index_url"), F.col("l.pos").cast("int").alias("pos"),
        F.col("l.name").alias("category_name"),
        F.concat(F.regexp_replace("url", r"index\.html$", ""), F.col("l.href")).alias("category_url"))


def listing_cards(parsed: DataFrame) -> DataFrame:
    cards = parsed.where(~F.col("is_index")).select("url", F.explode("cards").alias("c"))
    return cards.select("url", F.col("c.card_pos").cast("int").alias("card_pos"), "c.title", "c.price",
                        "c.star_rating", "c.availability", "c.complete")


def next_links(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_index")).select("url", "next_url")


def pagination_walk(starts: DataFrame, edges: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow next links from every start.

    ``starts``: (index_url, category_pos, category_name, url); ``edges``:
    (url, next_url); ``status``: (url, usable).  Returns (visited, stops):
    visited rows (index_url, category_pos, category_name, page_no, url) and
    the stops at a missing or unusable URL (index_url, category_pos,
    page_no, url, reason).

    A page has one next link at most, so walks can be followed by jumps: each round
    doubles the length of all jumps between usable pages and adds what the pages
    reached so far reach by one jump.  Of several visits of a page by a walk the
    first counts, which also ends cycles.  The rounds grow with the logarithm of the
    longest walk; each is checkpointed.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    ok = status.select("url", "usable")
    targets = ok.select(F.col("url").alias("next_url"), F.col("usable").alias("next_usable"))
    links = edges.where(F.col("next_url").isNotNull()).join(targets, "next_url", "left").select(
        "url", "next_url", "next_usable").checkpoint(eager=True)
    keys = ["index_url", "category_pos", "category_name"]
    first = starts.join(ok, "url", "left").select(*keys, F.lit(1).cast("long").alias("page_no"), "url", "usable")
    reached = first.where("usable").drop("usable").checkpoint(eager=True)
    jumps, length, known = links.where("next_usable").select("url", "next_url"), 1, reached.count()
    while known:
        further = reached.join(jumps, "url").select(*keys, (F.col("page_no") + length).alias("page_no"), F.col("next_url").alias("url"))
        reached = reached.unionByName(further).groupBy(*keys, "url").agg(F.min("page_no").alias("page_no")).checkpoint(eager=True)
        before, known = known, reached.count()
        if known == before:
            break
        onward = jumps.select(F.col("url").alias("next_url"), F.col("next_url").alias("onward"))
        jumps = jumps.join(onward, "next_url").select("url", F.col("onward").alias("next_url")).checkpoint(eager=True)
        length *= 2
    visited = reached.select(*keys, F.col("page_no").cast("int"), "url")
    refused = first.where(~F.coalesce("usable", F.lit(False))).select("index_url", "category_pos", "page_no", "url", "usable")
    ended = reached.join(links.where(~F.coalesce("next_usable", F.lit(False))), "url").select(
        "index_url", "category_pos", (F.col("page_no") + 1).alias("page_no"), F.col("next_url").alias("url"), F.col("next_usable").alias("usable"))
    stops = refused.unionByName(ended).select(
        "index_url", "category_pos", F.col("page_no").cast("int"), "url",
        F.when(F.col("usable").isNull(), "missing").otherwise("unusable").alias("reason"))
    return visited, stops
