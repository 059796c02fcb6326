"""Answering questions: request validation, intent, routing, context and
prompt rendering, reply validation, validated generation, extractive answers,
refusals and the JSON response body.

Every step is a DataFrame transformation over a table of requests, one row
per question; nothing loops on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_checks import field_type, is_number, is_string_array, parse_object

POLICY = "policy_question"
GENERAL = "general_question"

# Keywords that mark a question about store policies (matched as substrings of
# the lower-cased question).
POLICY_KEYWORDS = ["delivery", "return", "refund", "membership", "tracking", "cancel",
                   "gift card", "support hours"]

EXTRACTIVE_PREFIX = "Based on the retrieved context: "
EXTRACT_CHARS = 200
REFUSAL = "I can only answer questions about our store policies right now."
ERROR_ANSWER = "Sorry, I could not produce a valid answer."

GROUNDED_TEMPLATE = """You are a help-centre assistant for an online store.

Context documents:
{context}

Task: answer the customer's question using only the context documents above.
Question: {question}

Reply with one JSON object and nothing else, with the keys "answer" (a short
answer of at most three sentences), "sources" (the ids of the documents you
used) and "confidence" (a number from 0 to 1). If the documents do not cover
the question, say so in "answer" and return an empty "sources" list.
Example: {"answer": "Orders ship in two days.", "sources": ["doc_7"], "confidence": 0.8}"""

DIRECT_TEMPLATE = """You are a help-centre assistant for an online store.

Question: {question}

Reply with one JSON object and nothing else, with the keys "answer" (one or two
polite sentences), "sources" (an empty list) and "confidence" (a number from 0
to 1).
Example: {"answer": "I can help with orders, returns and deliveries.", "sources": [], "confidence": 0.9}"""


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id (a request delivered twice is one request)."""
    return raw.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``valid`` and ``query``: valid when the payload is one JSON object
    whose 'query' is a string (blank allowed, extra keys allowed)."""
    v = parse_object(F.col(payload_col))
    valid = F.coalesce(field_type(v, "$.query") == "STRING", F.lit(False))
    return requests.withColumn("_v", v).withColumn("valid", valid).withColumn(
        "query", F.when(F.col("valid"), F.try_variant_get(F.col("_v"), "$.query", "string"))).drop("_v")


def keyword_intent(query: Column, keywords: list[str] | None = None) -> Column:
    kws = F.array(*[F.lit(k.lower()) for k in (keywords or POLICY_KEYWORDS)])
    lowered = F.lower(query)
    hit = F.exists(kws, lambda k: lowered.contains(k))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(POLICY)).otherwise(F.lit(GENERAL))


def model_intent(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Intent from the recorded model reply (stage 'intent', attempt 1): policy
    when the lower-cased reply contains 'policy_question'; anything else,
    including no reply, is general."""
    intent_replies = replies.where((F.col("stage") == "intent") & (F.col("attempt") == 1)).select(
        "request_id", "reply").dropDuplicates(["request_id"])
    joined = requests.join(intent_replies, "request_id", "left")
    is_policy = F.coalesce(F.lower(F.col("reply")).contains(POLICY), F.lit(False))
    return joined.withColumn("intent", F.when(is_policy, F.lit(POLICY)).otherwise(F.lit(GENERAL))).drop("reply")


def route(intent: Column) -> Column:
    return F.when(intent == POLICY, F.lit("retrieve")).otherwise(F.lit("direct"))


def context_blocks(hits: DataFrame, index: DataFrame) -> DataFrame:
    """(request_id, context, hits): one '[doc_id] "text"' line per hit in rank
    order, joined by newlines."""
    lines = hits.join(index.select("doc_id", "document"), "doc_id").select(
        "request_id", "rank",
        F.concat(F.lit("["), F.col("doc_id"), F.lit('] "'), F.col("document"), F.lit('"')).alias("line"))
    grouped = lines.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_l"))
    return grouped.select("request_id", F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("context"),
                          F.size("_l").cast("int").alias("hits"))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders of ``template`` with column values.
    The template is split once on the driver; the values are concatenated as
    they are, so braces inside the data are never read as placeholders."""
    pattern = re.compile(r"\{(" + "|".join(re.escape(k) for k in values) + r")\}")
    parts, pos = [], 0
    for m in pattern.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[m.group(1)], F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def validate_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Adds valid, answer, sources, confidence: a reply is valid when it is one
    JSON object with a string 'answer', an array-of-strings 'sources' and a
    numeric 'confidence' in [0, 1]."""
    v = parse_object(F.col(reply_col))
    conf = F.try_variant_get(v, "$.confidence", "double")
    valid = (F.coalesce(field_type(v, "$.answer") == "STRING", F.lit(False))
             & F.coalesce(is_string_array(v, "$.sources"), F.lit(False))
             & F.coalesce(is_number(v, "$.confidence") & (conf >= 0) & (conf <= 1), F.lit(False)))
    return replies.withColumn("_v", v).withColumn("valid", valid).select(
        *[c for c in replies.columns], "valid",
        F.when(F.col("valid"), F.try_variant_get("_v", "$.answer", "string")).alias("answer"),
        F.when(F.col("valid"), F.try_variant_get("_v", "$.sources", "array<string>")).alias("sources"),
        F.when(F.col("valid"), F.try_variant_get("_v", "$.confidence", "double")).alias("confidence"))


def first_valid_answer(requests: DataFrame, replies: DataFrame, max_attempts: int = 3,
                       error_answer: str = ERROR_ANSWER) -> DataFrame:
    """Per request, the first valid 'answer' reply within ``max_attempts``
    attempts, else the error answer with no sources and confidence 0."""
    judged = validate_replies(replies.where((F.col("stage") == "answer") & (F.col("attempt") <= max_attempts)))
    best = judged.where("valid").groupBy("request_id").agg(
        F.min_by(F.struct("attempt", "answer", "sources", "confidence"), F.col("attempt")).alias("b"))
    joined = requests.select("request_id").join(best, "request_id", "left")
    return joined.select(
        "request_id",
        F.col("b.attempt").cast("int").alias("valid_attempt"),
        F.coalesce(F.col("b.answer"), F.lit(error_answer)).alias("answer"),
        F.coalesce(F.col("b.sources"), F.array().cast("array<string>")).alias("sources"),
        F.coalesce(F.col("b.confidence"), F.lit(0.0)).alias("confidence"))


def extractive_answers(hits: DataFrame, index: DataFrame, prefix: str = EXTRACTIVE_PREFIX,
                       chars: int = EXTRACT_CHARS) -> DataFrame:
    """Offline answer: prefix + the first ``chars`` code points of the best
    document; sources are all hits in rank order; confidence 1.0."""
    docs = hits.join(index.select("doc_id", "document"), "doc_id")
    grouped = docs.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "document", "similarity"))).alias("_h"))
    top = F.col("_h")[0]
    return grouped.select(
        "request_id",
        F.concat(F.lit(prefix), F.substring(top["document"], 1, chars)).alias("answer"),
        F.transform("_h", lambda h: h["doc_id"]).alias("sources"),
        F.lit(1.0).alias("confidence"),
        top["similarity"].alias("top_similarity"))


def refusals(requests: DataFrame, text: str = REFUSAL) -> DataFrame:
    return requests.select("request_id", F.lit(text).alias("answer"),
                           F.array().cast("array<string>").alias("sources"), F.lit(1.0).alias("confidence"))


def response_json(answers: DataFrame) -> DataFrame:
    return answers.select("request_id", F.to_json(F.struct("answer", "sources", "confidence")).alias("response"))

