"""Pack token sequences into training sequences of fixed length by bin completion.

Only the lengths matter to a packing, and there are no more different ones than a
sequence has places.  So the pieces are counted by length, a branch-and-bound search
over these counts finds how to fill the sequences, and a join hands out the places.

The search always fills up the sequence that holds the longest piece left.  Fillings that
another one beats for certain are skipped, the fullest come first, and one that can be
repeated is used as often as pieces last.  The first descent is a best-fit packing.  It
stays the incumbent until another branch needs fewer sequences; branches whose waste
already rules that out are cut off.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import schema_with, without
from quarry.llm.token_records import _tokenizer
from quarry.llm.words import slices, text_pieces
from quarry.operators.sequence import with_consecutive_ids

#: Fillings that the search looks at after its first descent, unless it meets the least
#: possible number of sequences earlier.
MOST_STEPS = 3000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns the id, piece (from 0), start (the text's tokens before it), length and ids
    (little-endian, 4 bytes each).  Only the last piece may be shorter.  Null texts
    count as empty; without an ``end_id`` these have no piece.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    made = ["piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, step = _tokenizer(tokenizer_path, "<u4"), 4 * capacity
        for part in (part for batch in batches for part in slices(batch, text_col)):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            ids = [b"".join(map(tokenizer.encode, text_pieces(t or b""))) + end for t in texts]
            cuts = [(n, a) for n, data in enumerate(ids) for a in range(0, len(data), step)]
            pieces = [ids[n][a:a + step] for n, a in cuts]
            columns = [part.column(0).take(pa.array([n for n, _ in cuts], pa.int64())), pa.array([a // step for _, a in cuts], pa.int32()),
                       pa.array([a // 4 for _, a in cuts], pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())]
            yield pa.record_batch(columns, [id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, schema_with(docs.select(id_col), "piece int, start long, length long, ids binary"))


class Filling(NamedTuple):
    """The lengths of pieces that fill a sequence, longest first, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    times: int


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing goes below; ``counts`` has the pieces by length.

    Pieces over half a sequence need one each.  For every limit up to a half, those
    that leave no room for pieces of the limit are set aside, and shorter pieces are too.
    """
    capacity, half = len(counts) - 1, (len(counts) - 1) // 2
    number, size = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limit = np.arange(1, half + 1)
    with_room = number[capacity - limit] - number[half]  # long pieces that leave room for the limit
    room = with_room * capacity - (size[capacity - limit] - size[half])
    more = -((size[limit - 1] - size[half] + room) // capacity)
    return int(number[-1] - number[half] + more.max(initial=0))


def fillings(counts: np.ndarray, longest: int) -> Iterator[tuple[int, ...] | None]:
    """Ways to fill up a sequence that holds the longest piece, the fullest first.

    None stands for each filling that another one beats, since a piece left over would
    fit in as well, or could take the place of a shorter one or of two.
    """
    room = len(counts) - 1 - longest
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    have = {x: int(counts[x]) - (x == longest) for x in lengths}
    reach = [1]  # bit n: the lengths so far can fill n places
    for x in lengths:
        sums, left, step = reach[-1], min(have[x], room // x), 1
        while left:
            take = min(step, left)
            sums |= sums << take * x & (1 << room + 1) - 1
            left, step = left - take, 2 * step
        reach.append(sums)

    def composed(total: int, usable: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for i in range(min(usable, bisect_right(lengths, total)) - 1, -1, -1):
            x = lengths[i]
            for n in range(min(have[x], total // x), 0, -1):
                if reach[i] >> total - n * x & 1:
                    for rest in composed(total - n * x, i):
                        yield (x,) * n + rest

    for total in range(room, -1, -1):
        if not reach[-1] >> total & 1:
            continue
        for found in composed(total, len(lengths)):
            used, waste = Counter(found), room - total
            spare = [x for x in lengths if have[x] > used[x]]
            left_over = lambda low, high: (at := bisect_left(spare, low)) < len(spare) and spare[at] <= high
            pairs = [*map(sum, combinations(used, 2)), *(2 * x for x in used if used[x] > 1)]
            beaten = (left_over(1, waste) or any(left_over(x + 1, x + waste) for x in used)
                      or any(left_over(x, x + waste) for x in pairs))
            yield None if beaten else (longest, *found)


def best_fillings(counts: np.ndarray, most_steps: int = MOST_STEPS) -> list[Filling]:
    """How to fill as few sequences as the search finds; ``counts`` has the pieces by length."""
    counts, goal = counts.copy(), least_sequences(counts)

    def choices() -> Iterator[Filling | None]:
        for found in fillings(counts, int(np.flatnonzero(counts)[-1])):
            times = min(int(counts[x]) // n for x, n in Counter(found).items()) if found else 0
            yield Filling(found, times) if found else None
            if times > 1:
                yield Filling(found, 1)

    def use(filling: Filling, sign: int) -> int:
        for x in filling.lengths:
            counts[x] -= sign * filling.times
        return sign * filling.times

    best, least, steps, n_filled = [], None, 0, 0
    path, open_choices = [], [choices()] if counts.any() else []
    while open_choices and (least is None or least > goal and steps < most_steps):
        filling = next(open_choices[-1], False)
        steps += least is not None
        if filling:
            path.append(filling)
            n_filled += use(filling, 1)
            if least is None or n_filled + least_sequences(counts) < least:
                if counts.any():
                    open_choices.append(choices())
                    continue
                best, least = list(path), n_filled
        elif filling is None:
            continue
        else:
            open_choices.pop()
        if path:
            n_filled += use(path.pop(), -1)
    return best


def _places(found: list[Filling], counts: np.ndarray) -> np.ndarray:
    """For pieces numbered by length, longest first: from which number on (a row each) they
    go where. A row has the number, the first sequence, the place in it, the length, and
    how many such pieces a sequence gets."""
    first = np.cumsum(counts[::-1])[::-1] - counts
    rows, sequence = [], 0
    for lengths, times in found:
        at = 0
        for x, n in Counter(lengths).items():
            rows.append((first[x], sequence, at, x, n))
            first[x] += n * times
            at += n * x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset``, the place in that sequence, to pieces
    with a ``length`` from 1 to ``capacity``.

    Pieces in a sequence follow each other without gaps, the longest first.  Equal rows
    are separate pieces.  At most one number per length reaches the driver, and at most
    a few rows per filling go back to the tasks.
    """
    plain = without(pieces, "sequence_id", "offset", "_hash", "_row", "_place")
    keyed = plain.withColumn("_hash", F.xxhash64(*[f"`{c}`" for c in plain.columns])).withColumn("_row", F.monotonically_increasing_id())
    numbered = with_consecutive_ids(keyed, [F.desc("length"), "_hash", "_row"], "_place").drop("_hash", "_row")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} doesn't fit into sequences of {capacity}")
        counts[length] = n
    places, names = _places(best_fillings(counts), counts), plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("_place").to_numpy() - 1
            first, sequence, offset, length, n = places[np.searchsorted(places[:, 0], place, "right") - 1].T
            columns = [batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(sequence + (place - first) // n), pa.array(offset + (place - first) % n * length)],
                                  [*names, "sequence_id", "offset"])

    return numbered.mapInArrow(run, schema_with(plain, "sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids (4 bytes each) of each sequence, from packed pieces with their ``ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence has places
    return packed.groupBy("sequence_id").agg(F.aggregate(pieces, F.lit(b""), lambda made, p: F.concat(made, p["ids"])).alias("ids"))
