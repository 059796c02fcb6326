"""Remove passages that an earlier document already has, by prefix-partitioned suffix trees.

Only the part of a suffix tree at least ``window`` words deep matters: a node there
with leaves from several documents is a repeated window, and neighbouring ones join up
to maximal repeats.  A leaf therefore carries two codes of its path from the root, at
PREFIX_WORDS words and at ``window`` words, instead of the words.

The suffixes are split by ranges of these codes.  A range holds about the same number
of suffixes everywhere, so rare prefixes share one, while the suffixes of a frequent
prefix are split further down their path.  Within a range, sorting puts the leaves of
each subtree next to each other, and one pass with constant memory reads off the nodes.

Most text is unique and never enters a tree: every window names its least run of
ANCHOR_WORDS words as its anchor, equal windows name equal anchors, and only windows
whose anchor occurs in several documents become suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import schema_with, without
from quarry.llm.words import Words, find_words, row_key, slices, window_codes, word_codes

PREFIX_WORDS = 8
ANCHOR_WORDS = 16

#: Documents without an id count as later than all others.
_LAST = (1 << 63) - 1


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows that lie in one text: first words, anchor codes, and word codes of the batch."""
    codes = word_codes(words)
    anchor_words = min(ANCHOR_WORDS, window)
    runs = window_codes(codes, anchor_words)
    span = window - anchor_words + 1
    if len(runs) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), codes
    least = runs.copy()
    width = 1
    while width < span:  # minimum over ever wider runs of starts
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.flatnonzero(text_of[:len(least)] == text_of[window - 1:][:len(least)])
    return at, least[at], codes


def _order(ids: pa.Array) -> pa.Array:
    return pc.fill_null(ids.cast(pa.int64()), _LAST)


def _anchors(window: int, id_col: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = find_words(part.column(text_col))
                at, anchors, _ = _windows(words, window)
                of = np.searchsorted(words.first, at, "right") - 1
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])
                of = pa.array(of[new])
                yield pa.record_batch([part.column("_row_key").take(of), _order(part.column(id_col)).take(of),
                                       pa.array(anchors[new].view(np.int64))], ["_row_key", "_order", "anchor"])
    return run


def _suffixes(window: int, id_col: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = find_words(part.column(text_col))
                at, anchors, codes = _windows(words, window)
                shared = np.unique(part.column("_anchors").flatten().to_numpy())
                at = at[np.isin(anchors.view(np.int64), shared)]
                of = np.searchsorted(words.first, at, "right") - 1
                prefix, path = (window_codes(codes, n)[at].view(np.int64) for n in (min(PREFIX_WORDS, window), window))
                yield pa.record_batch(
                    [pa.array(prefix), pa.array(path), _order(part.column(id_col)).take(pa.array(of)), part.column("_row_key").take(pa.array(of)),
                     pa.array((at - words.first[of]).astype(np.int32))], ["prefix", "path", "_order", "_row_key", "at"])
    return run


def _later_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by path and document, those whose node has a leaf of an earlier document."""
    node, earliest = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, path, order = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(path), bool)
        new[1:] = (path[1:] != path[:-1]) | (prefix[1:] != prefix[:-1])
        new[0] = node != (prefix[0], path[0])
        starts = np.flatnonzero(new)
        firsts = np.concatenate([[earliest], order[starts]])[np.cumsum(new)]
        node, earliest = (prefix[-1], path[-1]), firsts[-1]
        yield pa.record_batch(batch.filter(pa.array(order > firsts)).columns[3:], ["_row_key", "at"])


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words of its text that also occurs in
    a document with a smaller id.  The words left are joined by single spaces.  Null
    counts as an empty text; rows with the same id don't remove each other's words.
    """
    plain = without(docs, "_row_key", "_anchors", "_removed", "kept_text", "n_words", "n_removed")
    keyed = plain.withColumn("_row_key", row_key(plain, id_col, text_col))
    anchors = keyed.select(id_col, text_col, "_row_key").mapInArrow(_anchors(window, id_col, text_col), "_row_key long, _order long, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("_order").alias("a"), F.max("_order").alias("b")).where("a < b").select("anchor")
    sharing = anchors.join(shared, "anchor").groupBy("_row_key").agg(F.collect_set("anchor").alias("_anchors"))
    suffixes = (keyed.join(sharing, "_row_key")
                .mapInArrow(_suffixes(window, id_col, text_col), "prefix long, path long, _order long, _row_key long, at int"))
    later = (suffixes.repartitionByRange("prefix", "path").sortWithinPartitions("prefix", "path", "_order")
             .mapInArrow(_later_leaves, "_row_key long, at int"))
    removed = later.groupBy("_row_key").agg(F.collect_set("at").alias("_removed"))  # at most a document's words
    joined = keyed.join(removed, "_row_key", "left").select(*[f"`{c}`" for c in plain.columns], "_removed")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, starts in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("_removed")):
                words = (text or b"").split()
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = starts.values.to_numpy()
                    change[starts] += 1
                    np.subtract.at(change, starts + window, 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            made = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.record_batch([*batch.columns[:-1], *made], [*batch.schema.names[:-1], "kept_text", "n_words", "n_removed"])

    return joined.mapInArrow(rewrite, schema_with(plain, "kept_text string, n_words long, n_removed long"))
