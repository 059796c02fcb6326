"""Packing against the best of all packings, and whole made-up texts out and back."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import sequence_packing


def fewest(lengths, capacity):
    """The fewest sequences, by trying every place for every piece."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            rest = list(rooms)
            rest.remove(room)
            place(at + 1, [*rest, room - lengths[at]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_fewest_sequences():
    draw = random.Random(5)
    for _ in range(300):
        capacity = draw.choice([1, 7, 10, 20, 50])
        lengths = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(10))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        found = sequence_packing.best_fillings(counts)
        assert all(sum(f.lengths) <= capacity for f in found)
        assert (sum((np.bincount(f.lengths, minlength=capacity + 1) * f.times for f in found), np.zeros(capacity + 1, int)) == counts).all()
        needed = fewest(lengths, capacity)
        assert sequence_packing.least_sequences(counts) <= needed == sum(f.times for f in found), lengths


def test_steps_follow_the_lengths_not_the_pieces():
    """A thousand times the pieces need hardly more fillings."""
    counts = np.zeros(2049, np.int64)
    counts[1:] = np.random.default_rng(3).integers(1, 50, 2048)
    found, more = (sequence_packing.best_fillings(c) for c in (counts, counts * 1000))
    assert len(more) < 1.5 * len(found)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_texts(spark, capacity):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdeéß漢.", k=5)) for _ in range(n))
    rows = [(i, text(draw.randrange(0, 60)), "x") for i in range(60)] + [(60, None, None), (61, "", "x"), (61, "", "x"), (None, "null id", "x"), (62, text(4000), "x")]
    docs = spark.createDataFrame(rows + [(63, "the same", "x")] * 50, "doc_id long, text string, offset string").repartition(4)
    pieces = sequence_packing.token_pieces(docs, path, capacity, end_id=0)
    packed = sequence_packing.pack(pieces, capacity).cache()
    assert packed.count() == pieces.count()
    expected = sorted(((i, b"".join(t.to_bytes(4, "little") for t in [*plain.encode(t or "", add_special_tokens=False).ids, 0]))
                       for i, t in docs.select("doc_id", "text").collect()), key=repr)
    whole = packed.where("doc_id not in (61, 63) or doc_id is null").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "start", "length", "ids"))).alias("p"))
    for r in whole.collect():
        ids = b"".join(p.ids for p in r.p)
        assert (r.doc_id, ids) in expected
        assert [(p.start, p.length) for p in r.p] == [(a, min(capacity, len(ids) // 4 - a)) for a in range(0, len(ids) // 4, capacity)]
    assert packed.where("doc_id = 63").count() == 50
    made = {r.sequence_id: r.ids for r in sequence_packing.sequences(packed).collect()}
    assert sorted(made) == list(range(len(made))) and all(len(ids) <= 4 * capacity for ids in made.values())
    for r in packed.collect():
        assert made[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    total = sum(len(ids) for _, ids in expected) // 4
    assert sum(map(len, made.values())) == 4 * total and len(made) <= -(-total // capacity) + 1
    checked = packed.select(F.crc32("ids").alias("found"), "ids").first()
    assert checked.found == zlib.crc32(checked.ids)


def test_odd_lengths(spark):
    assert sequence_packing.pack(spark.createDataFrame([], "doc_id long, length long"), 8).collect() == []
    with pytest.raises(ValueError, match="length 9"):
        sequence_packing.pack(spark.createDataFrame([(1, 9)], "doc_id long, length long"), 8)
