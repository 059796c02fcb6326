"""Top-k similarity search between a table of questions and a table of
documents.

Exact search compares every question with every document, but never ships
the pairs: questions and documents are cut into blocks, each (question block,
document block) pair meets in one co-grouped task, NumPy scores the block in
small tiles, and only the k best documents per question leave the task.  A final
per-question ranking merges the blocks.  Block sizes bound the memory of a
task however large either side grows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.vector_search import BestVectors, first_of_equals, vectors
from quarry.operators.word_search import WordLists

TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def terms(col):
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0)


def l2_norm(col):
    return F.sqrt(F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _by_cosine(asked, found, k, **options):
    """The places of each question's best documents, and their cosines.  Equal questions
    are compared once, and of equal documents only the first ``k`` can be among the best."""
    import numpy as np
    questions, same = np.unique(vectors(asked["vec"]), axis=0, return_inverse=True)
    documents = vectors(found["vec"])
    best = BestVectors(questions, documents, k, **options)
    best.meet(np.arange(len(questions)), first_of_equals(documents, k))
    return best.places[same.ravel()], best.scores[same.ravel()]


def _by_counts(asked, found, k):
    """The same by the cosine of term counts."""
    import numpy as np
    lists, rows = WordLists(found["vec"].combine_chunks()), {}
    keys = [tuple(ts or ()) for ts in asked["vec"].to_pylist()]
    for ts in keys:
        if ts not in rows:
            rows[ts] = lists.best(ts, k)
    return tuple(np.stack(x) for x in zip(*(rows[ts] for ts in keys)))


def _by_distance(asked, found, k):
    """The same by Euclidean distance, made negative; a row never finds itself."""
    import numpy as np
    questions, documents = vectors(asked["vec"]), vectors(found["vec"])
    own, ids = np.asarray(asked["qid"].to_pylist(), dtype=object), np.asarray(found["did"].to_pylist(), dtype=object)
    places, scores = [], []
    for q, name in zip(questions, own):
        away = np.where(ids == name, -np.inf, -np.sqrt(((documents - q) ** 2).sum(axis=1)))
        best = np.argsort(-away, kind="stable")[:k]
        places.append(np.pad(best, (0, k - len(best)), constant_values=len(ids)))
        scores.append(np.pad(away[best], (0, k - len(best)), constant_values=-np.inf))
    return np.stack(places), np.stack(scores)


SEARCHES = {"cosine": _by_cosine, "rounded_cosine": functools.partial(_by_cosine, undefined=0.0, digits=9),
            "counts": _by_counts, "euclidean": _by_distance}


#: Up to this many blocks, questions are cut finer than their number demands, to keep all cores busy.
BUSY_BLOCKS, SMALL_BLOCK = 32, 8192


def _block_search(kind, k):
    def run(asked, found):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        found = found.take(pc.sort_indices(found["did"]))
        if not len(asked) or not len(found):
            return pa.table([asked["qid"].slice(0, 0), found["did"].slice(0, 0), pa.array([], pa.float64()), pa.array([], pa.int32())],
                            ["qid", "did", "similarity", "rank"])
        places, scores = SEARCHES.get(kind, kind)(asked, found, k)
        row, rank = np.nonzero(places < len(found))
        scores = scores[row, rank]
        return pa.table([asked["qid"].take(pa.array(row)), found["did"].take(pa.array(places[row, rank])),
                         pa.array(scores, mask=np.isneginf(scores)), pa.array((rank + 1).astype(np.int32))], ["qid", "did", "similarity", "rank"])

    return run


def blocked_top_k(queries: DataFrame, docs: DataFrame, *, k: int = 3, kind: str | Callable = "cosine",
                  q_block_rows: int = 65_536, d_block_rows: int = 131_072) -> DataFrame:
    """Exact top-k per question.  ``queries`` has (qid, vec[, part]) and
    ``docs`` (did, vec[, part]); with a ``part`` column a question only meets
    documents of the same part.  Returns (qid, rank, did, similarity); an undefined
    similarity (a vector of zeros) is null.  ``kind`` may be a search of one's own, as in SEARCHES."""
    single_part = "part" not in queries.columns and "part" not in docs.columns
    if "part" not in queries.columns:
        queries = queries.withColumn("part", F.lit(0))
    if "part" not in docs.columns:
        docs = docs.withColumn("part", F.lit(0))
    n_q = queries.count()
    biggest_part = docs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    b_q = max(1, math.ceil(n_q / q_block_rows), min(BUSY_BLOCKS, math.ceil(n_q / SMALL_BLOCK)))
    b_d = max(1, math.ceil(biggest_part / d_block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q_side = queries.select("qid", "vec", "part", F.pmod(F.xxhash64("qid", "part"), F.lit(b_q)).cast("int").alias("qb"), every(b_d).alias("db"))
    d_side = docs.select("*", every(b_q).alias("qb"), F.pmod(F.xxhash64("did"), F.lit(b_d)).cast("int").alias("db"))
    schema = f"qid {dict(queries.dtypes)['qid']}, did {dict(docs.dtypes)['did']}, similarity double, rank int"
    block = ["part", "qb", "db"]
    partial = q_side.groupBy(*block).cogroup(d_side.groupBy(*block)).applyInArrow(_block_search(kind, k), schema)
    if b_d == 1 and single_part:
        # Every question met every document in one task: its k rows are final.
        return partial.select("qid", "rank", "did", "similarity")
    w = Window.partitionBy("qid").orderBy(F.desc_nulls_last("similarity"), F.asc("did"))
    partial = partial.dropDuplicates(["qid", "did"])
    return partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "qid", F.col("rank").cast("int"), "did", "similarity")
