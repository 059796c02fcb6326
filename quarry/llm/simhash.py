"""Near-duplicate documents by SimHash fingerprints and an index over their byte positions.

Two 64-bit fingerprints that differ in at most ``distance`` bits differ in at most as
many of their eight bytes, so at least 8 - distance bytes agree in place.  The index
files each fingerprint under sets of byte positions, chosen such that however the
differing bytes fall, one set is spared.  Fingerprints that meet under a key are
counted: the bytes they share must reach the guaranteed number, and only then are their
bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shared import schema_with, stored, without
from quarry.llm.words import row_key

#: Keys with more fingerprints than this are split by two further byte positions.
CROWDED = 2000
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """A bit is set if it is set in over half the XXH64 hashes of the text's word
    shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle]])
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist())]), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(words) - shingle + 1).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed number; null counts as an empty text."""
    plain = without(docs, "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", shingle) for t in batch.column(text_col).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.record_batch([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, "fingerprint"])

    return plain.mapInArrow(run, schema_with(plain, "fingerprint long"))


def position_sets(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which one is spared by any ``distance`` differing bytes.

    The positions are dealt to two halves; of the 8 - distance bytes that agree, one
    half has at least half, rounded up, and all sets of that size are taken.
    """
    size = -(-(8 - distance) // 2)
    return [s for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for s in combinations(half, size)]


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << 8 * p for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _components(found: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of two and more among fingerprints of one key, each by its first one and the others."""
    left = found
    while len(left) > 1:
        seed, left = left[0], left[1:]
        queue, members = [seed], []
        while queue and len(left):
            differing = left ^ queue.pop()
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - distance
            near[near] = np.bitwise_count(differing[near]) <= distance
            if near.any():
                queue.extend(left[near])
                members.append(left[near])
                left = left[~near]
        if members:
            yield seed, np.concatenate(members)


def _links(distance: int):
    """Links that connect what is connected among the fingerprints of each key, from rows sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None

        def linked(groups: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [(np.full(len(m), s), m) for g in groups for s, m in _components(g, distance)]
            a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.uint64) for i in (0, 1))
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            which, key, found = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (which[1:] != which[:-1])
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(key))
            groups = []
            if last == (which[0], key[0]):
                held.append(found[:ends[0]])
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                groups.append(np.concatenate(held) if held else found[:0])
                several = np.flatnonzero(ends[:-1] - starts[:-1] > 1)
                groups += [found[starts[i]:ends[i]] for i in several]
                held = [found[starts[-1]:]]
            last = (which[-1], key[-1])
            yield linked(groups)
        yield linked([np.concatenate(held)] if held else [])
    return run


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` bits apart, enough
    to connect all that such links connect."""
    sets = position_sets(distance)
    filed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("which"), F.col("fingerprint").bitwiseAND(F.lit(_mask(s))).alias("key")) for i, s in enumerate(sets)])).alias("at"))
    filed = filed.select("at.which", "at.key", "fingerprint")
    crowded = stored(filed.groupBy("which", "key").count().where(F.col("count") > CROWDED).select("which", "key"), "crowded-keys")
    # Of the bytes outside a set, so many agree as well; under a crowded key, file by two of them, or as many as there are.
    more = min(2, 8 - distance - len(sets[0]))
    finer = {i: [s + x for x in combinations(sorted(set(range(8)) - set(s)), more)] for i, s in enumerate(sets)}
    masks = F.create_map(*[x for i in finer for x in (F.lit(i), F.array(*[F.lit(_mask(s)) for s in finer[i]]))])
    split = (filed.join(crowded, ["which", "key"]).select("which", "fingerprint", F.posexplode(masks[F.col("which")]).alias("n", "mask"))
             .select((F.col("which") * 1000 + F.col("n") + 1000).alias("which"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"))
    keyed = filed.join(crowded, ["which", "key"], "left_anti").unionByName(split)
    return (keyed.repartition("which", "key").sortWithinPartitions("which", "key", "fingerprint")
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without their texts, with ``fingerprint``, ``component_id``
    and ``component_fingerprint``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that can be reached over links, null if none of
    those rows has an id.  Texts without words all have the fingerprint 0 and are
    linked like others.
    """
    plain = without(docs, "component_id", "component_fingerprint")
    found = stored(with_fingerprints(plain, shingle, text_col).drop(text_col), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min(id_col).alias("_least"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("component_fingerprint"))
    smallest = rooted.groupBy("component_fingerprint").agg(F.min("_least").alias("component_id"))
    return found.join(rooted.join(smallest, "component_fingerprint").drop("_least"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``: that with
    the smallest id, null last.  Of several rows with this id an arbitrary but fixed
    text stays, and of rows equal in id and text, one."""
    plain = without(docs, "_row_key")
    keyed = plain.withColumn("_row_key", row_key(plain, id_col, text_col))
    classes = near_duplicates(keyed.select(id_col, text_col, "_row_key"), shingle, distance, id_col, text_col)
    first = F.min(F.struct(F.col(id_col).isNull().alias("without"), F.col(id_col), F.col("_row_key").alias("key")))
    keep = classes.groupBy("component_fingerprint").agg(first.alias("first")).select(F.col("first.key").alias("_row_key"))
    turn = F.row_number().over(Window.partitionBy("_row_key").orderBy(F.lit(0)))
    return keyed.join(keep, "_row_key", "left_semi").withColumn("_turn", turn).where("_turn = 1").select(*[f"`{c}`" for c in plain.columns])
