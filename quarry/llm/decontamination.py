"""Find benchmark passages in training texts by spaced seeds.

A seed is a fixed mask over neighbouring words: the words it shows are hashed, those it
hides may differ.  The two masks are chosen so that of any 13 neighbouring words with
two replaced, one mask fits somewhere without showing a replaced word.  Seeds of the
benchmark and of the texts are joined on their hashes, and the words around each hit
are compared: 13 neighbouring words must agree in four fifths.

Case and punctuation don't count.  A bitmap of fixed size over the benchmark's hashes
sorts out most seeds of the texts before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import schema_with, stored, without
from quarry.llm.words import find_words, row_key, slices, word_codes

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
OVERLAP = 13
#: Of OVERLAP words, or of all words of a shorter benchmark item, so many percent must agree.
AGREEING = 80
BITMAP_BITS = 1 << 26

_BEFORE = OVERLAP - 1 - max(m[-1] for m in MASKS[:1])
_CONTEXT = _BEFORE + OVERLAP

_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _seeds(texts: pa.Array, passes=None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position, hash and surrounding words (32 bits each) of every seed
    that ``passes`` lets through, and the texts' lengths in words."""
    words = find_words(pc.utf8_lower(texts.cast(pa.string())), _MARKS)
    codes = word_codes(words)
    lengths = np.diff(words.first)
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    ats, hashes = [], []
    for n, mask in enumerate(MASKS):
        count = max(0, len(codes) - mask[-1])
        h = np.full(count, n + 1, np.uint64)
        for offset in mask:
            h = (h ^ codes[offset:offset + count]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        at = np.flatnonzero(text_of[:count] == text_of[mask[-1]:])
        at = at if passes is None else at[passes(h[at])]
        ats.append(at)
        hashes.append(h[at])
    at, found = np.concatenate(ats), np.concatenate(hashes)
    of = text_of[at]
    around = at[:, None] + np.arange(-_BEFORE, OVERLAP)
    inside = (around >= words.first[of][:, None]) & (around < words.first[of + 1][:, None])
    context = np.where(inside, codes[np.clip(around, 0, max(len(codes) - 1, 0))] >> np.uint64(32), 0) if len(codes) else around
    return of, at - words.first[of], found, context.astype(np.uint32), lengths


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * 4
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _seed_table(key: str, text_col: str, bitmap=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if bitmap is None else bitmap.value
        passes = None if bits is None else lambda h: (bits[(h % np.uint64(BITMAP_BITS)) >> np.uint64(6)] >> (h & np.uint64(63))) & np.uint64(1) == 1
        for batch in batches:
            for part in slices(batch, text_col):
                of, at, found, context, lengths = _seeds(part.column(text_col), passes)
                need = -(-np.minimum(lengths[of], OVERLAP) * AGREEING // 100)
                yield pa.record_batch([part.column(key).take(pa.array(of)), pa.array(found.view(np.int64)), pa.array(at.astype(np.int32)),
                                       pa.array(need.astype(np.int32)), _binary(context)], [key, "seed", "at", "need", "context"])
    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best overlap around each hit, if it is good enough."""
    for batch in batches:
        ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _CONTEXT) for c in ("context", "of_item"))
        total = np.cumsum(np.pad((ours == theirs) & (ours > 0), ((0, 0), (1, 0))), axis=1)
        agreeing = (total[:, OVERLAP:] - total[:, :-OVERLAP]).max(axis=1, initial=0)
        good = agreeing >= batch.column("need").to_numpy()
        rows = batch.select(["_row_key", "item_id", "at"]).filter(pa.array(good))
        yield pa.record_batch([*rows.columns, pa.array(agreeing[good].astype(np.int32))], [*rows.schema.names, "agreeing"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item (item_id, text) found in it: the id,
    ``_row_key``, ``item_id``, ``at`` (the word where the first hit lies) and
    ``agreeing`` (of 13 neighbouring words, how many are the item's, at best).

    Null and empty texts on either side match nothing, nor do items of fewer than
    eight words, which ordinary prose may repeat by chance.
    """
    seeded = "seed long, at int, need int, context binary"
    items = stored(benchmark.select("item_id", "text").mapInArrow(
        _seed_table("item_id", "text"), schema_with(benchmark.select("item_id"), seeded)), "benchmark-seeds")
    filled = (items.groupBy(F.expr(f"shiftright(seed & {BITMAP_BITS - 1}, 6)").alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")).toPandas())  # at most a 64th of the bitmap's bits
    bits = np.zeros(BITMAP_BITS // 64, np.uint64)
    bits[filled["word"]] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    held = docs.sparkSession.sparkContext.broadcast(bits)
    keyed = docs.select(id_col, text_col, row_key(docs, id_col, text_col).alias("_row_key"))
    seeds = keyed.select("_row_key", text_col).mapInArrow(
        _seed_table("_row_key", text_col, held), f"_row_key long, {seeded}").drop("need")
    hits = seeds.join(items.select("seed", "item_id", "need", F.col("context").alias("of_item")), "seed")
    schema = schema_with(hits.select("_row_key", "item_id", "at"), "agreeing int")
    found = hits.mapInArrow(_agreeing, schema).groupBy("_row_key", "item_id").agg(F.min("at").alias("at"), F.max("agreeing").alias("agreeing"))
    return keyed.select(id_col, "_row_key").distinct().join(found, "_row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without a benchmark passage."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select("_row_key").distinct()
    plain = without(docs, "_row_key")
    return plain.withColumn("_row_key", row_key(plain, id_col, text_col)).join(found, "_row_key", "left_anti").drop("_row_key")
