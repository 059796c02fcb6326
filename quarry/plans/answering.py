"""Question-answering jobs over the help-centre corpus and the request log.

Offline mode classifies questions by keywords, retrieves the three nearest
documents for policy questions and answers extractively; model mode takes the
intent and the answer from recorded model replies, validated against the
response schema.  Invalid requests are set aside with their raw payload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import answering as ans
from quarry.operators import corpus
from quarry.operators import generation as gen
from quarry.operators.centre_tree import approx_top_k_cosine
from quarry.operators.retrieval import blocked_top_k, terms
from quarry.session import output_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or output_path(spark, 'answering')}/{name}"


def all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests with validity and the extracted query."""
    return ans.validate_requests(ans.distinct_requests(read_table(spark, tables_dir, "ask_requests")))


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_requests(spark, tables_dir).where("valid")


def request_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate payloads; invalid requests are written aside with their raw payload."""
    checked = all_requests(spark, tables_dir)
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "session_id", "payload"),
                _out(spark, out_dir, "quarantine"))
    return checked.select("request_id", "received_at", "session_id", "valid", "query")


def keyword_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_requests(spark, tables_dir).select("request_id", ans.keyword_intent(F.col("query")).alias("intent"))


def model_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies")
    return ans.model_intent(valid_requests(spark, tables_dir).select("request_id"), replies).select(
        "request_id", "intent")


def route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    intents = keyword_intent(spark, tables_dir)
    return intents.select("request_id", "intent", ans.route(F.col("intent")).alias("route"))


def kb_corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.scan_corpus(read_table(spark, tables_dir, "kb_files"))


def index(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = corpus.scan_corpus(read_table(spark, tables_dir, "kb_files"))
    return corpus.build_index(docs, read_table(spark, tables_dir, "kb_vectors"))[0]


def kb_index_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the document index (replacing it), the documents without a vector
    and a one-row summary with the indexed and missing counts."""
    docs = corpus.scan_corpus(read_table(spark, tables_dir, "kb_files"))
    idx, missing = corpus.build_index(docs, read_table(spark, tables_dir, "kb_vectors"))
    written = write_table(idx, _out(spark, out_dir, "kb_index"))
    missing = write_table(missing, _out(spark, out_dir, "kb_missing_vectors"))
    summary = written.agg(F.count(F.lit(1)).alias("indexed")).select(
        "indexed", missing.agg(F.count(F.lit(1))).scalar().alias("missing_vectors"))
    write_table(summary, _out(spark, out_dir, "kb_index_summary"))
    return written


def _cosine_hits(questions: DataFrame, idx: DataFrame, k: int = 3) -> DataFrame:
    q = questions.where(F.col("query_embedding").isNotNull()).select(
        F.col("request_id").alias("qid"), F.col("query_embedding").alias("vec"))
    d = idx.select(F.col("doc_id").alias("did"), F.col("embedding").alias("vec"))
    return blocked_top_k(q, d, k=k, kind="cosine").select(
        F.col("qid").alias("request_id"), "rank", F.col("did").alias("doc_id"), "similarity")


def cosine_top3_retrieval(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return _cosine_hits(valid_requests(spark, tables_dir), index(spark, tables_dir), k)


def approx_top3_retrieval(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    q = valid_requests(spark, tables_dir).where(F.col("query_embedding").isNotNull()).select(
        F.col("request_id").alias("qid"), F.col("query_embedding").alias("vec"))
    d = index(spark, tables_dir).select(F.col("doc_id").alias("did"), F.col("embedding").alias("vec"))
    return approx_top_k_cosine(q, d, k=k).select(
        F.col("qid").alias("request_id"), "rank", F.col("did").alias("doc_id"), "similarity")


def lexical_top3_retrieval(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    q = valid_requests(spark, tables_dir).select(F.col("request_id").alias("qid"), terms(F.col("query")).alias("vec"))
    d = kb_corpus_scan(spark, tables_dir).select(F.col("doc_id").alias("did"), terms(F.col("text")).alias("vec"))
    return blocked_top_k(q, d, k=k, kind="counts").select(
        F.col("qid").alias("request_id"), "rank", F.col("did").alias("doc_id"), "similarity")


def _policy_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_requests(spark, tables_dir)
    return valid.withColumn("intent", ans.keyword_intent(F.col("query"))).where(F.col("intent") == ans.POLICY)


def context_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = index(spark, tables_dir)
    hits = _cosine_hits(_policy_questions(spark, tables_dir), idx)
    return ans.context_blocks(hits, idx)


def _prompts(intents: DataFrame, idx: DataFrame, grounded: str, direct: str) -> DataFrame:
    """Prompts for rows (request_id, query, query_embedding, intent)."""
    policy = intents.where(F.col("intent") == ans.POLICY)
    ctx = ans.context_blocks(_cosine_hits(policy, idx), idx)
    joined = intents.join(ctx, "request_id", "left")
    use_grounded = (F.col("intent") == ans.POLICY) & F.col("context").isNotNull()
    prompt = F.when(use_grounded, ans.fill_template(grounded, {"context": F.col("context"), "question": F.col("query")})) \
        .otherwise(ans.fill_template(direct, {"question": F.col("query")}))
    return joined.select("request_id", F.when(use_grounded, F.lit("grounded")).otherwise(F.lit("direct")).alias("template"),
                         prompt.alias("prompt"))


def render_prompts(spark: SparkSession, tables_dir: str, grounded: str = ans.GROUNDED_TEMPLATE,
                   direct: str = ans.DIRECT_TEMPLATE) -> DataFrame:
    """Grounded prompt for policy questions (by model intent) with retrieved
    context, the direct prompt for every other valid question."""
    valid = valid_requests(spark, tables_dir).select("request_id", "query", "query_embedding")
    intents = ans.model_intent(valid, read_table(spark, tables_dir, "model_replies"))
    return _prompts(intents, index(spark, tables_dir), grounded, direct)


def answer_questions_live(spark: SparkSession, tables_dir: str, out_dir: str | None = None, ask: gen.Model | None = None,
                          grounded: str = ans.GROUNDED_TEMPLATE, direct: str = ans.DIRECT_TEMPLATE,
                          correction: str = gen.CORRECTION, error_answer: str = ans.ERROR_ANSWER) -> DataFrame:
    """Answer every valid question with a language model: one call for the intent, then
    up to three for a valid answer.  Without ``ask`` the recorded replies stand in for
    the model.  Invalid requests are written aside."""
    ask = ask or gen.recorded_model(read_table(spark, tables_dir, "model_replies"))
    checked = all_requests(spark, tables_dir)
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "session_id", "payload"),
                _out(spark, out_dir, "quarantine"))
    valid = checked.where("valid").select("request_id", "query", "query_embedding")
    # Written first, so that no question is sent to the model twice.
    intents = write_table(ans.model_intent(valid, gen.classify_with_model(valid, ask)), _out(spark, out_dir, "intents_live"))
    calls = gen.converse(_prompts(intents, index(spark, tables_dir), grounded, direct), ask, correction=correction)
    answers = calls.where("last").join(intents.select("request_id", "intent"), "request_id").select(
        "request_id", "intent", F.col("attempt").alias("attempts"), "messages", F.coalesce("answer", F.lit(error_answer)).alias("answer"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"), F.coalesce("confidence", F.lit(0.0)).alias("confidence"))
    return write_table(answers, _out(spark, out_dir, "answers_live"))


def reply_json_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies").where(F.col("stage") == "answer")
    return ans.validate_replies(replies).select("request_id", "attempt", "valid", "answer", "sources", "confidence")


def validated_generation(spark: SparkSession, tables_dir: str, error_answer: str = ans.ERROR_ANSWER) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies")
    return ans.first_valid_answer(valid_requests(spark, tables_dir), replies, error_answer=error_answer)


def extractive_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = index(spark, tables_dir)
    hits = _cosine_hits(_policy_questions(spark, tables_dir), idx)
    return ans.extractive_answers(hits, idx)


def offline_answers(valid: DataFrame, idx: DataFrame, refusal: str = ans.REFUSAL) -> DataFrame:
    """Keyword intent; policy questions with hits get the extractive answer,
    every other valid question the refusal."""
    with_intent = valid.withColumn("intent", ans.keyword_intent(F.col("query")))
    policy = with_intent.where(F.col("intent") == ans.POLICY)
    answered = ans.extractive_answers(_cosine_hits(policy, idx), idx)
    return with_intent.select("request_id", "intent").join(answered, "request_id", "left").select(
        "request_id", "intent", F.coalesce("answer", F.lit(refusal)).alias("answer"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"), F.coalesce("confidence", F.lit(1.0)).alias("confidence"))


def answer_questions_offline(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             refusal: str = ans.REFUSAL) -> DataFrame:
    checked = all_requests(spark, tables_dir)
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "session_id", "payload"),
                _out(spark, out_dir, "quarantine"))
    answers = offline_answers(checked.where("valid"), index(spark, tables_dir), refusal)
    return write_table(answers, _out(spark, out_dir, "answers_offline"))


def answer_questions_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           error_answer: str = ans.ERROR_ANSWER) -> DataFrame:
    checked = all_requests(spark, tables_dir)
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "session_id", "payload"),
                _out(spark, out_dir, "quarantine"))
    replies = read_table(spark, tables_dir, "model_replies")
    valid = checked.where("valid").select("request_id")
    intents = ans.model_intent(valid, replies)
    generated = ans.first_valid_answer(valid, replies, error_answer=error_answer)
    answers = intents.join(generated, "request_id").select("request_id", "intent", "answer", "sources", "confidence")
    return write_table(answers, _out(spark, out_dir, "answers_model"))


def response_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = offline_answers(valid_requests(spark, tables_dir), index(spark, tables_dir))
    return ans.response_json(answers)


def embed_texts(spark: SparkSession, tables_dir: str, dim: int = 32, encode: Callable[[Column], Column] | None = None) -> DataFrame:
    """Encode corpus documents and valid questions with ``encode`` (see
    :func:`quarry.operators.corpus.encoder_udf`), else with the built-in hashed encoder."""
    docs = kb_corpus_scan(spark, tables_dir).select(
        F.lit("document").alias("kind"), F.col("doc_id").alias("id"), "text")
    qs = valid_requests(spark, tables_dir).select(
        F.lit("question").alias("kind"), F.col("request_id").cast("string").alias("id"), F.col("query").alias("text"))
    both = docs.unionByName(qs)
    encoded = both.withColumn("embedding", encode(F.col("text"))) if encode else corpus.hashed_term_vectors(both, "text", "embedding", dim)
    return encoded.select("kind", "id", "embedding")


def encode_and_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      encode: Callable[[Column], Column] = corpus.letter_counts, k: int = 3) -> DataFrame:
    """Encode documents and questions, write the documents' index and find each valid
    question's ``k`` most similar documents.  Equal similarities, to nine places, go by
    the lower document id."""
    docs = kb_corpus_scan(spark, tables_dir).select("doc_id", F.col("text").alias("document"), "source", encode(F.col("text")).alias("embedding"))
    idx = write_table(docs, _out(spark, out_dir, "encoded_index"))
    questions = valid_requests(spark, tables_dir).select(F.col("request_id").alias("qid"), encode(F.col("query")).alias("vec"))
    return blocked_top_k(questions, idx.select(F.col("doc_id").alias("did"), F.col("embedding").alias("vec")), k=k, kind="rounded_cosine").select(
        F.col("qid").alias("request_id"), "rank", F.col("did").alias("doc_id"), "similarity")


def answer_mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, refusals, failures and confidence per pair of keyword and model intent,
    to choose between offline and model mode."""
    valid = valid_requests(spark, tables_dir)
    replies = read_table(spark, tables_dir, "model_replies")
    offline = offline_answers(valid, index(spark, tables_dir)).select(
        "request_id", F.col("intent").alias("offline_intent"), (F.size("sources") == 0).alias("refused"))
    by_model = ans.model_intent(valid.select("request_id"), replies).select("request_id", F.col("intent").alias("model_intent"))
    generated = ans.first_valid_answer(valid, replies).select("request_id", "valid_attempt", F.col("confidence").alias("own"))
    failed = F.col("valid_attempt").isNull()
    counts = offline.join(by_model, "request_id").join(generated, "request_id").groupBy("offline_intent", "model_intent").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("refused").alias("offline_refused"), F.count_if(failed).alias("model_failed"),
        F.avg(F.when(~failed, F.col("own"))).alias("mean_confidence"))
    intents = (ans.POLICY, ans.GENERAL)
    pairs = spark.createDataFrame([(a, b) for a in intents for b in intents], "offline_intent string, model_intent string")
    return pairs.join(counts, ["offline_intent", "model_intent"], "left").fillna(0, ["requests", "offline_refused", "model_failed"])


def answer_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that model answers cite without having been shown them."""
    valid = valid_requests(spark, tables_dir)
    replies = read_table(spark, tables_dir, "model_replies")
    answered = ans.first_valid_answer(valid, replies).where("valid_attempt is not null").select("request_id", "sources")
    policy = ans.model_intent(valid.select("request_id", "query_embedding"), replies).where(F.col("intent") == ans.POLICY)
    shown = _cosine_hits(policy, index(spark, tables_dir)).groupBy("request_id").agg(F.collect_set("doc_id").alias("shown"))
    cited = F.array_distinct("sources")
    return answered.join(shown, "request_id", "left").select(
        "request_id", F.when(F.col("shown").isNull(), "direct").otherwise("grounded").alias("template"), F.size(cited).alias("cited"),
        F.array_except(cited, F.coalesce("shown", F.array().cast("array<string>"))).alias("ungrounded"))


def kb_document_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each scanned document is retrieved and cited, unused ones included."""
    idx = index(spark, tables_dir)
    valid = valid_requests(spark, tables_dir)
    hits = _cosine_hits(_policy_questions(spark, tables_dir), idx).groupBy("doc_id", "request_id").agg(F.min("rank").alias("rank"))
    retrieved = hits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("retrieved"), F.count_if(F.col("rank") == 1).alias("top_hit"))
    answers = ans.first_valid_answer(valid, read_table(spark, tables_dir, "model_replies")).where("valid_attempt is not null")
    cited = answers.select(F.explode(F.array_distinct("sources")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("cited"))
    indexed = idx.select("doc_id", F.lit(True).alias("indexed")).distinct()
    return (kb_corpus_scan(spark, tables_dir).select("doc_id").distinct().join(indexed, "doc_id", "left")
            .join(retrieved, "doc_id", "left").join(cited, "doc_id", "left")
            .select("doc_id", F.coalesce("indexed", F.lit(False)).alias("indexed"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("retrieved", "top_hit", "cited")]))
