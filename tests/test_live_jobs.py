"""Live answering, encoding and searching, the listing stream, and shuffled columns."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarry.operators import splits
from quarry.operators.retrieval import blocked_top_k
from quarry.plans import answering, modelling


def test_live_answers_agree_with_recorded_ones(spark, tables_dir, out_dir):
    live = {r.request_id: r for r in answering.answer_questions_live(spark, tables_dir, out_dir).collect()}
    prompts = {r.request_id: r.prompt for r in answering.render_prompts(spark, tables_dir).collect()}
    recorded = answering.answer_questions_model(spark, tables_dir, out_dir).collect()
    assert len(live) == len(recorded)
    for r in recorded:
        own = live[r.request_id]
        assert (own.intent, own.answer, own.sources, own.confidence) == (r.intent, r.answer, r.sources, r.confidence)
        assert len(own.messages) == 2 * own.attempts - 1 and own.messages[0].content == prompts[r.request_id]


def test_search_by_letter_counts(spark, tables_dir, out_dir):
    def encode(text):
        found = Counter(c.lower() for c in text if c.isascii() and c.isalpha())
        return np.array([found[chr(97 + i)] for i in range(26)], float)

    docs = sorted((r.doc_id, encode(r.text)) for r in answering.kb_corpus_scan(spark, tables_dir).collect())
    vectors = np.array([v for _, v in docs])
    got = defaultdict(list)
    for r in answering.encode_and_search(spark, tables_dir, out_dir).orderBy("request_id", "rank").collect():
        got[r.request_id].append((r.doc_id, r.similarity))
    questions = answering.valid_requests(spark, tables_dir).select("request_id", "query").collect()
    assert len(got) == len(questions)
    for q in questions:
        own = encode(q.query)
        norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(own)
        scores = np.round(np.divide(vectors @ own, norms, out=np.zeros(len(docs)), where=norms > 0), 9)
        best = np.argsort(-scores, kind="stable")[:3]
        assert [d for d, _ in got[q.request_id]] == [docs[i][0] for i in best]
        assert np.allclose([s for _, s in got[q.request_id]], scores[best], atol=2e-9)


def test_search_without_questions_or_documents(spark):
    one = spark.createDataFrame([(1, "a", [1.0, 0.0])], "qid long, did string, vec array<double>")
    questions, docs = one.select("qid", "vec"), one.select("did", "vec")
    for kind in ("cosine", "rounded_cosine", "euclidean"):
        assert blocked_top_k(questions.where("qid > 1"), docs, kind=kind).isEmpty()
        assert blocked_top_k(questions, docs.where("did > 'b'"), kind=kind).isEmpty()


def test_shuffled_columns_keep_their_values(spark):
    df = spark.createDataFrame([(i, float(i) if i % 3 else None, str(i % 4)) for i in range(60)], "id long, x double, y string")
    rows = splits.shuffled_columns(df, "id", ["x", "y"], shuffles=3).collect()
    assert len(rows) == 60 * 2 * 3
    original = {r.id: r for r in df.collect()}
    for feature, other in (("x", "y"), ("y", "x")):
        part = [r for r in rows if r.feature == feature]
        assert Counter(r[feature] for r in part) == Counter({v: 3 * n for v, n in Counter(r[feature] for r in original.values()).items()})
        assert all(r[other] == original[r.id][other] for r in part)
        assert sum(r[feature] != original[r.id][feature] for r in part) > 60


def test_importance_of_columns(spark, tables_dir):
    rows = modelling.permutation_importance(spark, tables_dir, shuffles=2).collect()
    assert len(rows) == 21 and len({(r.model, r.accuracy) for r in rows}) == 3
    sex = [r.importance for r in rows if r.feature == "sex"]
    assert min(sex) > 0
