import json

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import answering as ans
from quarry.operators import centre_tree
from quarry.operators.retrieval import blocked_top_k, terms


def _vectors(spark, n_q=60, n_d=45, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    q = rng.normal(size=(n_q, dim)).round(1)
    d = rng.normal(size=(n_d, dim)).round(1)
    d[5] = d[6]  # an exact tie between two documents
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(q)], "qid bigint, vec array<float>")
    ddf = spark.createDataFrame([(f"d{j:03d}", [float(x) for x in v]) for j, v in enumerate(d)],
                                "did string, vec array<float>")
    return q.astype(np.float32).astype(float), d.astype(np.float32).astype(float), qdf, ddf


def _brute(q, d, k=3):
    sims = (q @ d.T) / (np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(d, axis=1)[None, :])
    out = {}
    for i in range(len(q)):
        order = sorted(range(len(d)), key=lambda j: (-sims[i, j], j))[:k]
        out[i] = [(f"d{j:03d}", sims[i, j]) for j in order]
    return out


def test_blocked_top_k_equals_brute_force_for_any_block_size(spark):
    q, d, qdf, ddf = _vectors(spark)
    want = _brute(q, d)
    for qb, db in [(1024, 8192), (7, 10), (60, 4)]:
        got = blocked_top_k(qdf, ddf, k=3, q_block_rows=qb, d_block_rows=db).toPandas()
        for qid, g in got.groupby("qid"):
            g = g.sort_values("rank")
            assert g["did"].tolist() == [x for x, _ in want[qid]]
            assert np.allclose(g["similarity"], [s for _, s in want[qid]], rtol=1e-9)


def test_approximate_search_returns_true_similarities(spark, monkeypatch):
    """In blocks and batches of several sizes, with ids that tie and a vector of zeros."""
    for n_d, block in ((7, 8192), (200, 8192), (3000, 700)):
        monkeypatch.setattr(centre_tree, "BLOCK_ROWS", block)
        q, d, qdf, ddf = _vectors(spark, n_q=150, n_d=n_d)
        want = _brute(q, d)
        got = centre_tree.approx_top_k_cosine(qdf, ddf.repartition(2), k=3).toPandas()
        hits = sum(len({x for x, _ in want[i]} & set(g["did"])) for i, g in got.groupby("qid"))
        assert hits >= 0.9 * sum(map(len, want.values())) and not got.duplicated(["qid", "did"]).any()
        sims = (q @ d.T) / (np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(d, axis=1)[None, :])
        assert all(abs(sims[r.qid, int(r.did[1:])] - r.similarity) < 1e-6 for r in got.itertuples())
        assert (got.sort_values(["qid", "rank"]).groupby("qid")["similarity"].diff().fillna(0) <= 0).all()
    assert centre_tree.approx_top_k_cosine(qdf, ddf.where("false")).count() == 0


def test_fitted_models_score_after_an_approximate_search(spark):
    from quarry.operators import models
    _, _, qdf, ddf = _vectors(spark)
    centre_tree.approx_top_k_cosine(qdf, ddf).count()
    rows = spark.range(40).selectExpr("id", "cast(id % 2 as double) as label", "id * 1.0 as age", "'a' as sex")
    fitted = models.fit_pipeline(rows, models.logistic_regression(40, max_iter=5), ["age"], ["sex"])
    assert models.score(fitted, rows, ["id"]).count() == len(models.score(fitted, rows, ["id"]).collect()) == 40


def test_lexical_top_k_matches_brute_force(spark):
    docs = ["Refunds take five days.", "Delivery is free over 50.", "Gift cards never expire!",
            "", "refund REFUND refund"]
    queries = ["how long do refunds take", "free delivery?", "xyz", "Refund"]
    ddf = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(docs)], "did string, text string").select(
        "did", terms(F.col("text")).alias("vec"))
    qdf = spark.createDataFrame([(i, t) for i, t in enumerate(queries)], "qid bigint, text string").select(
        "qid", terms(F.col("text")).alias("vec"))
    got = blocked_top_k(qdf, ddf, k=3, kind="counts").toPandas()
    import re
    from collections import Counter

    def vec(t):
        return Counter(re.findall(r"[^\W_]+", t.lower()))

    for qid, g in got.groupby("qid"):
        qv = vec(queries[qid])
        sims = []
        for j, t in enumerate(docs):
            dv = vec(t)
            dot = sum(qv[w] * dv[w] for w in qv)
            nq, nd = np.sqrt(sum(v * v for v in qv.values())), np.sqrt(sum(v * v for v in dv.values()))
            sims.append(dot / (nq * nd) if nq and nd else 0.0)
        order = sorted(range(len(docs)), key=lambda j: (-sims[j], f"d{j}"))[:3]
        assert g.sort_values("rank")["did"].tolist() == [f"d{j}" for j in order]


def _python_request_check(payload):
    """Reference semantics with the standard JSON parser."""
    if payload is None:
        return False, None
    try:
        v = json.loads(payload.strip())
    except ValueError:
        return False, None
    if isinstance(v, dict) and isinstance(v.get("query"), str):
        return True, v["query"]
    return False, None


def test_request_validation_agrees_with_python_json(spark):
    # Payloads below are made up for the test, including broken ones.
    payloads = ['{"query": "where is my order"}', '  {"query": "padded"}\n', '{"query": ""}',
                '{"query": 5}', '{"query": null}', '{"other": "x"}', '"just text"', '[1, 2]',
                '{"query": "cut', '{"query": "caf\\u00e9 {braces}", "extra": 1}', None, '',
                '{"query": "emoji \\ud83d\\ude00"}', '{"query": "ok"} trailing words']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id bigint, payload string")
    got = {r.request_id: (r.valid, r.query) for r in ans.validate_requests(df).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == _python_request_check(p), p


def test_reply_validation_rules(spark):
    # Replies below are made up for the test.
    replies = {
        1: '{"answer": "Yes.", "sources": ["doc_1"], "confidence": 0.9}',
        2: '```json\n{"answer": "Yes.", "sources": [], "confidence": 0.9}\n```',
        3: '{"answer": "Yes.", "sources": [], "confidence": 0.9} Hope this helps.',
        4: '{"answer": "Yes.", "sources": [], "confidence": 1.5}',
        5: '{"answer": "Yes.", "sources": [], "confidence": "0.5"}',
        6: '{"answer": "Yes.", "sources": [], "confidence": true}',
        7: '{"answer": 42, "sources": [], "confidence": 0.5}',
        8: '{"answer": "Yes.", "sources": "doc_1", "confidence": 0.5}',
        9: '{"answer": "Yes.", "sources": [1, 2], "confidence": 0.5}',
        10: '{"answer": "Yes.", "confidence": 0.5}',
        11: '', 12: '7', 13: '  {"answer": "Ok", "sources": [], "confidence": 1, "extra": {"a": 1}}  ',
        14: '{"answer": "Ok", "sources": [], "confidence": 0}',
    }
    df = spark.createDataFrame([(k, v) for k, v in replies.items()], "request_id bigint, reply string")
    got = {r.request_id: r for r in ans.validate_replies(df).collect()}
    valid = {k for k, r in got.items() if r.valid}
    assert valid == {1, 13, 14}
    assert got[1].sources == ["doc_1"] and got[1].confidence == 0.9 and got[13].confidence == 1.0
    assert got[4].answer is None and got[4].sources is None


def test_first_valid_answer_takes_earliest_valid_attempt(spark):
    reqs = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    rows = [(1, "answer", 1, "bad"), (1, "answer", 2, '{"answer": "two", "sources": ["a", "b"], "confidence": 0.4}'),
            (1, "answer", 3, '{"answer": "three", "sources": [], "confidence": 0.9}'),
            (2, "answer", 1, "nope"), (2, "answer", 2, "nope"), (2, "answer", 3, "nope"),
            (3, "intent", 1, '{"answer": "x", "sources": [], "confidence": 0.9}')]
    replies = spark.createDataFrame(rows, "request_id bigint, stage string, attempt int, reply string")
    got = {r.request_id: r for r in ans.first_valid_answer(reqs, replies).collect()}
    assert (got[1].valid_attempt, got[1].answer, got[1].sources) == (2, "two", ["a", "b"])
    assert got[2].valid_attempt is None and got[2].confidence == 0.0 and got[2].sources == []
    assert got[3].answer == ans.ERROR_ANSWER


def test_keyword_intent_substrings(spark):
    qs = ["RETURNING an item", "Gift Card balance", "deliver it", "track my order", "giftcard", "support  hours"]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    got = [r[0] for r in df.select(ans.keyword_intent(F.col("q"))).collect()]
    assert got == [ans.POLICY, ans.POLICY, ans.GENERAL, ans.GENERAL, ans.GENERAL, ans.GENERAL]


def test_template_fill_never_expands_braces_in_data(spark):
    df = spark.createDataFrame([("what is {context}?", "[d1] \"text {question}\"")], "q string, c string")
    tpl = "C:{context}|Q:{question}|{other}"
    got = df.select(ans.fill_template(tpl, {"context": F.col("c"), "question": F.col("q")})).first()[0]
    assert got == 'C:[d1] "text {question}"|Q:what is {context}?|{other}'


def test_context_and_extractive_answer(spark):
    hits = spark.createDataFrame([(1, 2, "b", 0.5), (1, 1, "a", 0.9)], "request_id bigint, rank int, doc_id string, similarity double")
    index = spark.createDataFrame([("a", "x" * 250), ("b", 'say "hi"')], "doc_id string, document string")
    ctx = ans.context_blocks(hits, index).first()
    assert ctx.context == "[a] \"" + "x" * 250 + "\"\n[b] \"say \"hi\"\"" and ctx.hits == 2
    e = ans.extractive_answers(hits, index).first()
    assert e.answer == ans.EXTRACTIVE_PREFIX + "x" * 200 and e.sources == ["a", "b"] and e.top_similarity == 0.9
    body = json.loads(ans.response_json(ans.extractive_answers(hits, index).drop("top_similarity")).first().response)
    assert body == {"answer": e.answer, "sources": ["a", "b"], "confidence": 1.0}


def test_approximate_search_recall_on_the_tables(spark, data_root):
    from quarry.plans.answering import approx_top3_retrieval, cosine_top3_retrieval
    for folder in ("sf0.001", "odd"):
        tables_dir = f"{data_root}/{folder}"
        exact = cosine_top3_retrieval(spark, tables_dir).toPandas()
        approx = approx_top3_retrieval(spark, tables_dir).toPandas()
        merged = exact.merge(approx, on=["request_id", "doc_id"], how="left", suffixes=("", "_a"))
        recall = merged.groupby("request_id")["rank_a"].apply(lambda s: s.notna().mean()).mean()
        assert recall >= 0.9
        assert approx.groupby("request_id").size().max() <= 3


def test_caller_supplied_encoder_runs_in_batches(spark):
    from quarry.operators.corpus import encoder_udf, hashed_term_vectors

    def make_encoder():
        # A made-up encoder for the test: text length and vowel count.
        def encode(texts):
            return np.array([[len(t), sum(ch in "aeiou" for ch in t)] for t in texts], dtype=np.float32)
        return encode

    df = spark.createDataFrame([("hello",), ("gift cards",)], "text string")
    enc = encoder_udf(make_encoder, dim=2, batch_size=1)
    got = [r[0] for r in df.select(enc("text")).collect()]
    assert got == [[5.0, 2.0], [10.0, 2.0]]
    vecs = [r.embedding for r in hashed_term_vectors(df, "text", dim=8).collect()]
    assert all(len(v) == 8 and abs(sum(x * x for x in v) - 1) < 1e-5 for v in vecs)
