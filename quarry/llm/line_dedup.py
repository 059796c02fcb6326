"""Drop lines that many documents share, reversibly.

An exact table holds how many documents have each line.  Documents can be added to it
and taken out again.  Beside it, one cuckoo filter per shard of the line keys holds the
common lines; a cuckoo filter can forget a key, which a Bloom filter can't.  The
filters sort out nearly all rare lines where the documents are read, and the exact
table then decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import schema_with, stored, without
from quarry.llm.words import row_key

#: Filters larger than this together stay where they are; every line then goes to the exact table.
MOST_BROADCAST_BYTES = 64 << 20
KEYS_PER_SHARD = 1 << 20
SLOTS_PER_BUCKET = 4


class CuckooFilter:
    """A set of 64-bit hashes, each kept as a 16-bit mark in one of two buckets.

    ``contains`` has no false negatives.  An ``insert`` that finds no room lets the
    filter admit everything from then on, which costs speed, not correctness.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / SLOTS_PER_BUCKET / 0.45))))
        return cls(np.zeros((buckets, SLOTS_PER_BUCKET), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        marks = (hashes >> np.uint64(48)) | np.uint64(1)
        first = hashes & mask
        return marks.astype(np.uint16), first.astype(np.int64), (first ^ (self._step(marks) & mask)).astype(np.int64)

    @staticmethod
    def _step(marks: np.ndarray) -> np.ndarray:
        return marks * np.uint64(0x5BD1E995) >> np.uint64(3)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.table):
            return np.ones(len(hashes), bool)
        marks, a, b = self._places(hashes)
        return ((self.table[a] == marks[:, None]) | (self.table[b] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        turn = 0
        for mark, a, b in zip(*(x.tolist() for x in self._places(hashes))) if len(self.table) else ():
            for _ in range(500):
                free = next(((at, slot) for at in (a, b) for slot in range(SLOTS_PER_BUCKET) if not self.table[at, slot]), None)
                if free:
                    self.table[free] = mark
                    break
                turn += 1  # move a mark from its bucket to its other one
                slot = turn % SLOTS_PER_BUCKET
                mark, self.table[b, slot] = int(self.table[b, slot]), mark
                a, b = b, b ^ int(self._step(np.uint64(mark)) & np.uint64(len(self.table) - 1))
            else:
                self.table = self.table[:0]
                return

    def delete(self, hashes: np.ndarray) -> None:
        for mark, a, b in zip(*(x.tolist() for x in self._places(hashes))) if len(self.table) else ():
            at = next(((at, slot) for at in (a, b) for slot in range(SLOTS_PER_BUCKET) if self.table[at, slot] == mark), None)
            if at:
                self.table[at] = 0


@dataclass
class LineIndex:
    """``counts``: key, n_docs.  ``filters``: shard, data.  ``least_docs``: from how many
    documents on a line is common.  ``shards``: into how many the keys are split."""

    counts: DataFrame
    filters: DataFrame
    least_docs: int
    shards: int
    least_chars: int


def _keys(text: bytes, least_chars: int) -> list[bytes | None]:
    """A 128-bit key for each line, null for lines too short to count."""
    lines = [line.strip().lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if k and (least_chars < 2 or len(k.decode()) >= least_chars) else None for k in lines]


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(k)[:8] for k in keys), np.uint64)


def _shard(shards: int):
    """A key's shard, from bytes that its filter doesn't use."""
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def count_lines(docs: DataFrame, text_col: str = "text", least_chars: int = 1) -> DataFrame:
    """How many rows of ``docs`` have each line: key, n_docs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for t in _texts(batch.column(0)) for k in {*_keys(t, least_chars)} - {None}]
            yield pa.record_batch([pa.array(found, pa.binary())], ["key"])

    return docs.select(text_col).mapInArrow(run, "key binary").groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))


def build_index(docs: DataFrame, least_docs: int = 10, text_col: str = "text", least_chars: int = 1) -> LineIndex:
    """Count the lines of all documents and file the common ones in new filters."""
    return _with_filters(stored(count_lines(docs, text_col, least_chars), "line-counts"), least_docs, least_chars)


def _with_filters(counts: DataFrame, least_docs: int, least_chars: int) -> LineIndex:
    common = counts.where(F.col("n_docs") >= least_docs)
    shards = max(1, -(-common.count() // KEYS_PER_SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.sized(len(group))
        made.insert(_hashes(group["key"]))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "data": [made.to_bytes()]})

    filters = common.select("key", _shard(shards).alias("shard")).groupBy("shard").applyInPandas(build, "shard int, data binary")
    return LineIndex(counts, stored(filters, "line-filters"), least_docs, shards, least_chars)


def _changed(index: LineIndex, docs: DataFrame, sign: int, text_col: str) -> LineIndex:
    change = count_lines(docs, text_col, index.least_chars).select("key", (sign * F.col("n_docs")).alias("change"))
    merged = stored(
        index.counts.select("key", "n_docs", F.lit(0).cast("long").alias("change"))
        .unionByName(change.withColumn("n_docs", F.lit(0).cast("long")))
        .groupBy("key").agg(F.sum("n_docs").alias("before"), F.sum("change").alias("change"))
        .withColumn("n_docs", F.greatest(F.col("before") + F.col("change"), F.lit(0))), "line-counts")
    was, now = F.col("before") >= index.least_docs, F.col("n_docs") >= index.least_docs
    crossed = merged.where(was != now).select("key", now.alias("common"), _shard(index.shards).alias("shard"))

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if not len(new):
            return old[["shard", "data"]]
        held = CuckooFilter.from_bytes(old["data"].iloc[0]) if len(old) else CuckooFilter.sized(2 * len(new))
        held.delete(_hashes(new["key"][~new["common"]]))
        held.insert(_hashes(new["key"][new["common"]]))
        return pd.DataFrame({"shard": new["shard"].iloc[:1], "data": [held.to_bytes()]})

    filters = index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, data binary")
    return LineIndex(merged.where("n_docs > 0").select("key", "n_docs"), stored(filters, "line-filters"),
                     index.least_docs, index.shards, index.least_chars)


def add_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """The index with further documents counted."""
    return _changed(index, docs, 1, text_col)


def remove_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """The index as if these documents had never been added to it."""
    return _changed(index, docs, -1, text_col)


def _possible(filters: dict[int, CuckooFilter], shards: pd.Series, keys: pd.Series) -> np.ndarray:
    hit, hashes = np.zeros(len(keys), bool), _hashes(keys)
    for shard, own in filters.items():
        at = np.flatnonzero(shards.to_numpy() == shard)
        hit[at] = own.contains(hashes[at])
    return hit


def drop_common_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``kept_text`` (the lines that aren't common, joined by newlines), ``n_lines``
    and ``n_dropped``.  Null and empty texts are one empty line, which always stays."""
    least_chars = index.least_chars
    keyed = without(docs, "_row_key", "_common", "kept_text", "n_lines", "n_dropped").withColumn("_row_key", row_key(docs, id_col, text_col))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{*_keys(t, least_chars)} - {None} for t in _texts(batch.column(1))]
            rows = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.record_batch([pa.array(rows), pa.array([k for f in found for k in f], pa.binary())], ["_row_key", "key"])

    lines = keyed.select("_row_key", text_col).mapInArrow(keys_of, "_row_key long, key binary")
    size = index.filters.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]
    if size <= MOST_BROADCAST_BYTES:
        held = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["data"]) for r in index.filters.collect()})

        def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filters = {shard: CuckooFilter.from_bytes(data) for shard, data in held.value.items()}
            for batch in batches:
                yield batch.loc[_possible(filters, batch["shard"], batch["key"]), ["_row_key", "key"]]

        lines = lines.withColumn("shard", _shard(index.shards)).mapInPandas(passing, "_row_key long, key binary")
    common = (lines.join(index.counts.where(F.col("n_docs") >= index.least_docs), "key")
              .groupBy("_row_key").agg(F.collect_set("key").alias("_common")))  # at most a document's lines

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, common in zip(_texts(batch.column(text_col)), batch.column("_common").to_pylist()):
                lines, stay = text.split(b"\n"), None
                if common:
                    drop = set(common)
                    stay = [line for line, key in zip(lines, _keys(text, least_chars)) if key not in drop]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay) if common else 0)
                kept.append(b"\n".join(stay) if common else text)
            columns = [batch.column(i) for i in range(batch.num_columns - 2)]
            made = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.record_batch(columns + made, batch.schema.names[:-2] + ["kept_text", "n_lines", "n_dropped"])

    plain = keyed.drop("_row_key")
    joined = keyed.join(common, "_row_key", "left").select(*[f"`{c}`" for c in plain.columns], "_common", "_row_key")
    return joined.mapInArrow(rewrite, schema_with(plain, "kept_text string, n_lines long, n_dropped long"))
