"""Approximate top-k cosine search through a tree of centres with two levels.

The tree is fitted on a bounded sample of the documents: branches first, then leaves
within each branch.  Every document goes to one leaf, every question to its nearest
ones.  How many that takes is found out by searching the sample exactly for some of the
questions.  Questions and documents meet in blocks of bounded size, as in the exact
search, and within a block a question is compared with the documents of its leaves only.
So a question travels once per block of documents, however many leaves it looks into.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.retrieval import blocked_top_k
from quarry.operators.vector_search import BestVectors, vectors

#: Documents that the tree is fitted on, and questions that the number of leaves is fitted on, at most.
SAMPLED_DOCS, SAMPLED_QUESTIONS = 20_000, 500
#: Share of the sample's true neighbours whose leaves must be searched.
RECALL = 0.96
#: Documents of a block.
BLOCK_ROWS = 131_072
ROUNDS = 8


class CentreTree(NamedTuple):
    """Unit vectors of branches and leaves; the leaves of a branch lie together, and
    ``ends`` has where each branch's end."""

    branches: np.ndarray
    leaves: np.ndarray
    ends: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1; zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _centres(vectors: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Up to ``n`` centres of unit vectors, by spherical k-means."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:n]]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = unit(np.where(np.any(sums, axis=1, keepdims=True), sums, centres))
    return centres


def fit_tree(sample: np.ndarray, n_leaves: int, seed: int = 42) -> CentreTree:
    branches = _centres(sample, math.ceil(math.sqrt(n_leaves)), seed)
    branch = (sample @ branches.T).argmax(axis=1)
    members = [sample[branch == b] for b in range(len(branches))]
    leaves = [_centres(m, max(1, round(n_leaves * len(m) / len(sample))), seed) if len(m) else branches[b:b + 1] for b, m in enumerate(members)]
    return CentreTree(branches, np.concatenate(leaves), np.cumsum([len(x) for x in leaves]))


def leaf_order(tree: CentreTree, vectors: np.ndarray, n_branches: int) -> np.ndarray:
    """The leaves of each vector's ``n_branches`` nearest branches, nearest first, then
    the others in no useful order."""
    near = np.argsort(-(vectors @ tree.branches.T), axis=1)[:, :n_branches]
    likeness = np.full((len(vectors), len(tree.leaves)), -np.inf)
    for b, (start, end) in enumerate(zip(np.concatenate([[0], tree.ends]), tree.ends)):
        rows = np.flatnonzero((near == b).any(axis=1))
        likeness[rows, start:end] = vectors[rows] @ tree.leaves[start:end].T
    return np.argsort(-likeness, axis=1)


def leaves_to_search(tree: CentreTree, docs: np.ndarray, questions: np.ndarray, k: int) -> tuple[int, int]:
    """How many branches to look into, and how many leaves to search there, to meet
    RECALL of the questions' true neighbours among the documents."""
    nearest = np.argsort(-(questions @ docs.T), axis=1)[:, :k]
    leaf = leaf_order(tree, docs, 1)[:, 0][nearest]
    branch_place = np.argsort(np.argsort(-(questions @ tree.branches.T), axis=1), axis=1)
    places = np.take_along_axis(branch_place, np.searchsorted(tree.ends, leaf, "right"), axis=1)
    n_branches = int(np.quantile(places, (1 + RECALL) / 2, method="higher")) + 1
    places = np.take_along_axis(np.argsort(leaf_order(tree, questions, n_branches), axis=1), leaf, axis=1)
    return n_branches, int(np.quantile(places, RECALL, method="higher")) + 1


def _sample(df: DataFrame, id_col: str, most: int) -> tuple[int, np.ndarray]:
    """The number of rows, and the unit vectors of at most ``most`` of them."""
    rows = df.orderBy(F.xxhash64(id_col), id_col).select("vec").limit(most).toArrow()
    return df.count(), unit(vectors(rows["vec"]))


def _leaves(tree: CentreTree, rows: np.ndarray, n_branches: int, n_leaves: int) -> np.ndarray:
    """The nearest leaves of each vector."""
    parts = [leaf_order(tree, unit(rows[at:at + 2048]), n_branches)[:, :n_leaves] for at in range(0, len(rows), 2048)]
    return np.concatenate(parts)


def approx_top_k_cosine(queries: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """About the ``k`` most similar documents (did, vec) for each question (qid, vec):
    (qid, rank, did, similarity), the similarity being exact.

    Ids are unique and vectors have equal lengths.  The similarity is null for a vector of zeros.
    """
    (n_docs, sample), (n_questions, asking) = _sample(docs, "did", SAMPLED_DOCS), _sample(queries, "qid", SAMPLED_QUESTIONS)
    kinds = {**dict(queries.dtypes), **dict(docs.dtypes)}
    if not n_docs or not n_questions:
        return docs.sparkSession.createDataFrame([], f"qid {kinds['qid']}, rank int, did {kinds['did']}, similarity double")
    tree = fit_tree(sample, min(len(sample) // 16 + 1, math.ceil(math.sqrt(n_docs))))
    n_branches, n_leaves = leaves_to_search(tree, sample, asking, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            leaf = _leaves(tree, vectors(batch.column(1)), 1, 1)[:, 0]
            yield pa.record_batch([*batch.columns, pa.array(leaf.astype(np.int32))], ["did", "vec", "leaf"])

    def search(asked: pa.Table, found: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
        questions, leaf = vectors(asked["vec"]), found["leaf"].to_numpy()
        best = BestVectors(questions, vectors(found["vec"]), k)
        visits = np.zeros((len(tree.leaves), len(questions)), bool)
        visits[_leaves(tree, questions, n_branches, n_leaves), np.arange(len(questions))[:, None]] = True
        members = np.split(np.argsort(leaf, kind="stable"), np.searchsorted(np.sort(leaf), np.arange(1, len(tree.leaves))))
        for visitors, documents in zip(visits, members):
            if len(documents):
                best.meet(np.flatnonzero(visitors), documents)
        return best.places, best.scores

    placed = docs.select("did", "vec").mapInArrow(place, f"did {kinds['did']}, vec {kinds['vec']}, leaf int")
    return blocked_top_k(queries.select("qid", "vec"), placed, k=k, kind=search, d_block_rows=BLOCK_ROWS)
