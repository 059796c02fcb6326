"""Words of whole texts, as Spark expressions and as NumPy arrays over Arrow batches.

A word is a longest run of characters other than the six ASCII white-space
characters.  The NumPy side works on the UTF-8 buffers of a batch, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at once; the arrays over them take about fifty times as much.
SLICE_BYTES = 1 << 20


def word_list(text: Column) -> Column:
    """The words of a text in order; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def row_key(df: DataFrame, id_col: str, text_col: str) -> Column:
    """A key that rows share only if they agree in id and text, for joining
    results back when ids repeat."""
    return F.xxhash64(F.col(id_col), F.lit(1), F.col(text_col))


class Words(NamedTuple):
    """Words of several texts: the joined bytes, where each word starts and ends
    in them, and the number of each text's first word (one more entry than texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        limit = (size[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, int(np.searchsorted(size, limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_pieces(text: bytes, size: int = 4 * SLICE_BYTES) -> Iterator[bytes]:
    """A text cut before spaces or newlines into pieces of about ``size`` bytes."""
    at = 0
    while at < len(text):
        cuts = [c for c in (text.find(mark, at + size) for mark in (b" ", b"\n")) if c >= 0]
        to = min(cuts, default=len(text))
        yield text[at:to]
        at = to


def find_words(texts: pa.Array, separators: np.ndarray = _IS_SPACE) -> Words:
    """Locate the words of every text; null counts as empty.  ``separators`` has True
    for each byte that isn't part of a word."""
    binary = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    space = separators[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(~space & before)
    return Words(data, start, np.flatnonzero(~space & after) + 1, np.searchsorted(start, offsets))


_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial sums over [start, end), modulo 2**64, that don't depend on where the range lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values), _BASE), out=total[1:])
    back = _powers(len(values) + 1, pow(_BASE, -1, 2**64))
    return (total[end] - total[start]) * back[start]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(words: Words) -> np.ndarray:
    """A 64-bit code of each word's bytes."""
    return _mixed(_range_sums(_LETTERS[words.data], words.start, words.end))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code of each run of ``length`` codes, by the run's first position."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    at = np.arange(len(codes) - length + 1)
    return _mixed(_range_sums(codes, at, at + length) + np.uint64(length))
